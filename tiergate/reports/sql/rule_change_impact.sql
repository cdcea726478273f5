SELECT coalesce(rejection_reason, 'Clean') AS current_outcome,
       CASE WHEN rejection_reason = 'Missing/Null Values' OR folded = '' THEN 'Missing/Null Values'
            WHEN quantity <= 0 THEN 'Invalid Quantity'
            WHEN unit_price <= 0 THEN 'Invalid Price'
            WHEN NOT regexp_full_match(
                customer_email, '[\p{L}\p{N}_.+-]+@[\p{L}\p{N}_.-]+\.[\p{L}\p{N}_]+\n?'
            ) THEN 'Malformed Email'
            ELSE 'Clean'
       END AS proposed_outcome,
       count(*) AS row_count,
       coalesce(sum(abs(value)), 0) AS total_value
FROM sales
GROUP BY ALL
