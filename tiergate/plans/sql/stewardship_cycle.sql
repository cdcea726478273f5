WITH fixes AS (
    SELECT transaction_id,
           any_value(COLUMNS(['product_name', 'quantity', 'unit_price', 'customer_email',
                              'transaction_date'])
                     ORDER BY corrected_at DESC, correction_id DESC)
    FROM sales_corrections
    GROUP BY transaction_id
), merged AS (
    SELECT $SALE_FIELDS, $MASTER_DATA_REASON AS reason FROM (${feed_upsert})
), replayed AS (
    SELECT sale.transaction_id,
           coalesce(fix.product_name, sale.product_name) AS product_name,
           coalesce(fix.quantity, sale.quantity) AS quantity,
           coalesce(fix.unit_price, sale.unit_price) AS unit_price,
           coalesce(fix.customer_email, sale.customer_email) AS customer_email,
           coalesce(fix.transaction_date, sale.transaction_date) AS transaction_date
    FROM merged AS sale
    LEFT JOIN fixes AS fix ON fix.transaction_id = if(reason IS NULL, NULL, sale.transaction_id)
), phases AS (
    SELECT 'published' AS phase, $SALE_FIELDS FROM raw_sales
    UNION ALL SELECT 'merged', $SALE_FIELDS FROM merged
    UNION ALL SELECT 'replayed', $SALE_FIELDS FROM replayed
)
SELECT phase, outcome, count(*) AS row_count,
       CAST(coalesce(sum(abs($VALUE)), 0) AS DECIMAL(38,2)) AS total_value
FROM (SELECT *, coalesce($MASTER_DATA_REASON, 'Clean') AS outcome FROM phases)
GROUP BY phase, outcome
