SELECT 'Validated Data' AS tier_name, count(*) AS row_count FROM clean
UNION ALL
SELECT 'Quarantined Data', count(*) FROM quarantine
