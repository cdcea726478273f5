WITH latest AS (
    SELECT *, (epoch_us(TIMESTAMP '2026-01-29') - epoch_us(received_at)) // 86400000000 AS age
    FROM messages
    WHERE received_at <= TIMESTAMP '2026-01-29'
    QUALIFY transaction_id IS NULL OR row_number() OVER (
        PARTITION BY transaction_id ORDER BY received_at DESC, message_id DESC
    ) = 1
)
SELECT source_system, rejection_reason,
       CASE WHEN age < 2 THEN '0-1' WHEN age < 7 THEN '2-6' WHEN age < 14 THEN '7-13'
            ELSE '14+' END AS age_band,
       count(*) AS open_sales, coalesce(sum(abs(value)), 0) AS blocked_value
FROM latest
WHERE rejection_reason IS NOT NULL AND NOT EXISTS (
    SELECT 1
    FROM sales_corrections AS fix
    WHERE fix.transaction_id = latest.transaction_id
      AND corrected_at BETWEEN received_at AND TIMESTAMP '2026-01-29'
)
GROUP BY ALL
