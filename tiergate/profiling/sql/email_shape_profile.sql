SELECT regexp_replace(customer_email, '[\p{L}\p{N}]+', 'a', 'g') AS shape,
       regexp_full_match(customer_email, $EMAIL_PATTERN) AS well_formed,
       count(*) AS row_count, count(DISTINCT customer_email) AS address_count,
       min(customer_email) AS example_email
FROM raw_sales
WHERE customer_email IS NOT NULL
GROUP BY ALL
