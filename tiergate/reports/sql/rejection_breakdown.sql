SELECT rejection_reason, anomaly_count,
       CAST((20000 * anomaly_count + quarantined) // (2 * quarantined) * 0.01 AS DECIMAL(5,2))
           AS percentage_of_errors
FROM (
    SELECT rejection_reason, count(*) AS anomaly_count,
           CAST(sum(count(*)) OVER () AS BIGINT) AS quarantined
    FROM quarantine
    GROUP BY rejection_reason
)
ORDER BY anomaly_count DESC, rejection_reason
