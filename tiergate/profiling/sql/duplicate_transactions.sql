SELECT transaction_id, count(*) AS row_count,
       count(DISTINCT row($SALE_FIELDS)) AS version_count,
       concat_ws(
           ',',
           if(count(DISTINCT [product_name]) > 1, 'product_name', NULL),
           if(count(DISTINCT [quantity]) > 1, 'quantity', NULL),
           if(count(DISTINCT [unit_price]) > 1, 'unit_price', NULL),
           if(count(DISTINCT [customer_email]) > 1, 'customer_email', NULL),
           if(count(DISTINCT [transaction_date]) > 1, 'transaction_date', NULL)
       ) AS conflicting_fields,
       count(*) - count(rejection_reason) AS clean_rows
FROM sales
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING count(*) > 1
