SELECT min(product_name) AS product_name,
       CAST(sum(quantity) AS BIGINT) AS total_units_sold,
       CAST(sum(value) AS DECIMAL(18,2)) AS gross_revenue
FROM clean
GROUP BY folded
ORDER BY 3 DESC, 1
LIMIT 5
