SELECT $SALE_FIELDS,
       count(*) OVER (PARTITION BY transaction_id) - 1 AS dropped_rows,
       sum(value) OVER (PARTITION BY transaction_id) - value AS dropped_value
FROM clean
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY transaction_date DESC, product_name, quantity, unit_price, customer_email
) = 1
