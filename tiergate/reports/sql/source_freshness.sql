WITH timed AS (
    SELECT *, epoch_us(received_at) - epoch_us(transaction_date) AS delay,
           epoch_us(received_at) - epoch_us(lag(received_at) OVER (
               PARTITION BY source_system ORDER BY received_at, message_id
           )) AS silence
    FROM messages
)
SELECT source_system, CAST(received_at AS DATE) AS received_date, count(*) AS message_count,
       count(*) FILTER (delay BETWEEN 0 AND 86400000000) AS on_time_count,
       count(*) FILTER (delay > 86400000000) AS late_count,
       count(*) FILTER (delay < 0) AS future_count,
       count(*) FILTER (delay IS NULL) AS undated_count,
       max(silence // 1000000) AS max_silence_seconds
FROM timed
GROUP BY ALL
