SELECT message_id, source_system, 'product_name' AS field_name,
       CAST(length(product_name) AS INTEGER) AS value_length, 100 AS length_limit
FROM messages
WHERE length(product_name) > 100
UNION ALL
SELECT message_id, source_system, 'customer_email', CAST(length(customer_email) AS INTEGER), 150
FROM messages
WHERE length(customer_email) > 150
