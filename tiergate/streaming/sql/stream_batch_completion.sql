SELECT batch_id, declared_rows, coalesce(len(receipts), 0) AS received_rows,
       receipts[declared_rows] AS completed_at,
       CASE WHEN completed_at IS NULL THEN 'incomplete'
            WHEN completed_at <= sent_at + INTERVAL 15 MINUTES THEN 'on_time'
            ELSE 'late'
       END AS delivery
FROM load_batches
LEFT JOIN (
    SELECT batch_id, list(received_at ORDER BY received_at) AS receipts FROM messages GROUP BY ALL
) USING (batch_id)
WHERE declared_rows > 0
