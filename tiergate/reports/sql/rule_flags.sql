SELECT $SALE_FIELDS,
       rejection_reason IS NOT DISTINCT FROM 'Missing/Null Values' AS breaks_completeness,
       (quantity <= 0) IS TRUE AS breaks_quantity,
       (unit_price < 0) IS TRUE AS breaks_price,
       regexp_full_match(customer_email, $EMAIL_PATTERN) IS NOT TRUE AS breaks_email
FROM sales
