SELECT CAST(sum(hours) // count(hours) AS BIGINT) AS avg_latency_hours,
       min(hours) AS min_latency_hours,
       max(hours) AS max_latency_hours
FROM (
    SELECT date_diff('hour', date_trunc('hour', transaction_date), TIMESTAMP '2026-01-01') AS hours
    FROM clean
)
