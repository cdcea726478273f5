WITH versions AS (
    SELECT * FROM (SELECT * FROM sales UNION ALL BY NAME SELECT * FROM messages)
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY received_at DESC NULLS LAST, message_id DESC, transaction_date DESC NULLS LAST,
                 product_name DESC NULLS LAST, quantity DESC NULLS LAST,
                 unit_price DESC NULLS LAST, customer_email DESC NULLS LAST
    ) = 1
), applied AS (
    SELECT correction_id, fix.transaction_id,
           coalesce(fix.product_name, sale.product_name) AS product_name,
           coalesce(fix.quantity, sale.quantity) AS quantity,
           coalesce(fix.unit_price, sale.unit_price) AS unit_price,
           coalesce(fix.customer_email, sale.customer_email) AS customer_email,
           coalesce(fix.transaction_date, sale.transaction_date) AS transaction_date,
           sale
    FROM sales_corrections AS fix
    LEFT JOIN versions AS sale ON sale.transaction_id = fix.transaction_id
), judged AS (
    SELECT *, sale.rejection_reason AS old_reason,
           if(sale.transaction_id IS NULL, NULL, $REASON) AS new_reason
    FROM applied
)
SELECT correction_id, transaction_id,
       CASE WHEN sale.transaction_id IS NULL THEN 'unknown_sale'
            WHEN row($SALE_FIELDS) IS NOT DISTINCT FROM row(
                sale.transaction_id, sale.product_name, sale.quantity, sale.unit_price,
                sale.customer_email, sale.transaction_date
            ) THEN 'no_change'
            WHEN old_reason IS NULL THEN if(new_reason IS NULL, 'edits_clean_sale', 'breaks')
            ELSE if(new_reason IS NULL, 'repairs', 'still_rejected')
       END AS effect,
       old_reason, new_reason
FROM judged
