WITH sent AS (
    SELECT source_system, count(*) AS delivered, count(DISTINCT message_id) AS total_rows,
           count(DISTINCT message_id) FILTER (rejection_reason IS NULL) AS clean_rows,
           count(DISTINCT message_id)
               FILTER (rejection_reason IS DISTINCT FROM 'Missing/Null Values') AS complete,
           count(DISTINCT message_id) FILTER (
               received_at BETWEEN transaction_date AND transaction_date + INTERVAL 24 HOURS
           ) AS timely
    FROM deliveries
    GROUP BY source_system
), declared AS (
    SELECT source_system, count(*) AS batches, count(*) FILTER (verdict = 'ok') AS reconciled
    FROM load_batches
    JOIN (${batch_control_totals}) USING (batch_id)
    GROUP BY source_system
)
SELECT source_system, coalesce(total_rows, 0) AS message_count,
       coalesce(batches, 0) AS declared_batches,
       CAST((20000 * complete + total_rows) // (2 * total_rows) * 0.01 AS DECIMAL(5,2))
           AS completeness_pct,
       CAST((20000 * clean_rows + complete) // nullif(2 * complete, 0) * 0.01 AS DECIMAL(5,2))
           AS validity_pct,
       CAST((20000 * total_rows + delivered) // (2 * delivered) * 0.01 AS DECIMAL(5,2))
           AS uniqueness_pct,
       CAST((20000 * timely + total_rows) // (2 * total_rows) * 0.01 AS DECIMAL(5,2))
           AS timeliness_pct,
       CAST((20000 * reconciled + batches) // (2 * batches) * 0.01 AS DECIMAL(5,2))
           AS reconciled_pct,
       $STATUS AS status
FROM sent
FULL JOIN declared USING (source_system)
