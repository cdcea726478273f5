WITH marked AS (
    SELECT *, received_at > lag(received_at) OVER (PARTITION BY source_system ORDER BY received_at)
                            + INTERVAL 60 SECONDS AS starts_anew
    FROM messages
    WHERE rejection_reason IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts_anew) OVER (PARTITION BY source_system ORDER BY received_at)
                  AS burst
    FROM marked
)
SELECT source_system, min(received_at) AS burst_start, max(received_at) AS burst_end,
       count(*) AS rejected_messages, coalesce(sum(abs(value)), 0) AS blocked_value
FROM numbered
GROUP BY source_system, burst
HAVING count(*) >= 5
