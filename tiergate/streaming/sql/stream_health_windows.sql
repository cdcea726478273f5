SELECT window_start, count(*) AS total_rows, count(*) - count(rejection_reason) AS clean_rows,
       CAST((20000 * clean_rows + total_rows) // (2 * total_rows) * 0.01 AS DECIMAL(5,2))
           AS health_pct
FROM (
    SELECT date_trunc('day', transaction_date)
               + to_hours(hour(transaction_date) // 6 * 6 - unnest([0, 6, 12, 18])) AS window_start,
           rejection_reason
    FROM messages
    WHERE transaction_date BETWEEN received_at - INTERVAL 168 HOURS AND received_at
)
GROUP BY window_start
