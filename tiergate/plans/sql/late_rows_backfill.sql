WITH latest AS (
    SELECT * FROM messages
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY received_at DESC, message_id DESC
    ) = 1
), stored AS (
    SELECT transaction_date, rejection_reason, message_id
    FROM latest
    ANTI JOIN raw_sales USING (transaction_id)
    WHERE transaction_date < TIMESTAMP '2026-01-01'
    UNION ALL
    SELECT transaction_date, rejection_reason, NULL FROM sales
)
SELECT strftime(transaction_date, '%Y-%m') AS sale_month,
       count(*) - count(rejection_reason) AS clean_rows,
       count(rejection_reason) AS quarantine_rows,
       count(message_id) AS added_rows
FROM stored
GROUP BY ALL
