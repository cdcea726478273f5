SELECT coalesce(min(product_name), 'NULL_PRODUCT') AS product, count(*) AS total_errors,
       rejection_reason
FROM quarantine
GROUP BY folded, rejection_reason
ORDER BY total_errors DESC, product, rejection_reason
LIMIT 5
