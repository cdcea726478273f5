WITH cells AS (
    SELECT 'transaction_id' AS field_name, CAST(transaction_id AS VARCHAR) AS text,
           CAST(transaction_id AS DECIMAL(38,2)) AS number, CAST(NULL AS TIMESTAMP) AS time
    FROM raw_sales
    UNION ALL SELECT 'product_name', product_name, length(product_name), NULL FROM raw_sales
    UNION ALL SELECT 'quantity', CAST(quantity AS VARCHAR), quantity, NULL FROM raw_sales
    UNION ALL SELECT 'unit_price', CAST(unit_price AS VARCHAR), unit_price, NULL FROM raw_sales
    UNION ALL SELECT 'customer_email', customer_email, length(customer_email), NULL FROM raw_sales
    UNION ALL SELECT 'transaction_date', CAST(transaction_date AS VARCHAR), NULL, transaction_date
              FROM raw_sales
), counted AS (
    SELECT *, count(text) OVER (PARTITION BY field_name, text) AS alike FROM cells
)
SELECT field_name, count(alike) AS row_count, count(alike) - count(text) AS null_count,
       count(*) FILTER (text = '') AS empty_count, count(DISTINCT text) AS distinct_count,
       coalesce(max(alike), 0) AS top_count, min(number) AS min_number, max(number) AS max_number,
       min(time) AS min_time, max(time) AS max_time
FROM unnest(string_split('$SALE_FIELDS', ', ')) AS fields(field_name)
LEFT JOIN counted USING (field_name)
GROUP BY field_name
