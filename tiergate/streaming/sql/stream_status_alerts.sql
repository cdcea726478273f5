SELECT source_system, alert_date,
       lag($STATUS) OVER (PARTITION BY source_system ORDER BY alert_date) AS previous_status,
       $STATUS AS status, total_rows, clean_rows
FROM (
    SELECT source_system, CAST(received_at AS DATE) AS alert_date, count(*) AS total_rows,
           count(*) - count(rejection_reason) AS clean_rows
    FROM messages
    GROUP BY ALL
)
QUALIFY status <> coalesce(previous_status, 'OPTIMAL')
