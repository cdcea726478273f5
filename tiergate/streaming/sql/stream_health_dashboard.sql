SELECT source_system, clean_rows AS total_clean, total_rows - clean_rows AS total_quarantine,
       100 * clean_rows / total_rows AS reliability_index, $STATUS AS status,
       blocked_value, last_received_at
FROM (
    SELECT source_system, count(*) AS total_rows, count(*) - count(rejection_reason) AS clean_rows,
           coalesce(sum(abs(value)) FILTER (rejection_reason IS NOT NULL), 0) AS blocked_value,
           max(received_at) AS last_received_at
    FROM deliveries
    GROUP BY ALL
)
