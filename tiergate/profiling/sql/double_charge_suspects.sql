SELECT *, lag(transaction_id) OVER purchase AS previous_id,
       lag(transaction_date) OVER purchase AS previous_date
FROM (
    SELECT DISTINCT transaction_id, folded AS product_name, quantity, unit_price,
           lower(rtrim(customer_email, ' ')) AS customer_email, transaction_date
    FROM clean
)
WINDOW purchase AS (
    PARTITION BY customer_email, product_name, quantity, unit_price
    ORDER BY transaction_date, transaction_id
)
QUALIFY previous_id <> transaction_id AND transaction_date <= previous_date + INTERVAL 120 SECONDS
