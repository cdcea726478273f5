WITH fixes AS (
    SELECT transaction_id,
           any_value(COLUMNS(['product_name', 'quantity', 'unit_price', 'customer_email',
                              'transaction_date'])
                     ORDER BY corrected_at DESC, correction_id DESC)
    FROM sales_corrections
    GROUP BY transaction_id
), corrected AS (
    SELECT sale.transaction_id,
           coalesce(fix.product_name, sale.product_name) AS product_name,
           coalesce(fix.quantity, sale.quantity) AS quantity,
           coalesce(fix.unit_price, sale.unit_price) AS unit_price,
           coalesce(fix.customer_email, sale.customer_email) AS customer_email,
           coalesce(fix.transaction_date, sale.transaction_date) AS transaction_date,
           rejection_reason AS old_reason, fix.transaction_id IS NOT NULL AS has_fix
    FROM quarantine AS sale
    LEFT JOIN fixes AS fix ON fix.transaction_id = sale.transaction_id
)
SELECT $SALE_FIELDS, old_reason, $REASON AS new_reason,
       CASE WHEN new_reason IS NULL THEN 'released' WHEN has_fix THEN 'still_rejected'
            ELSE 'untouched' END AS outcome
FROM corrected
