SELECT report_name, CAST(row_count AS BIGINT) AS row_count
FROM (
    SELECT 'row_reconciliation' AS report_name, 1 AS row_count
    UNION ALL SELECT 'health_score', 1
    UNION ALL SELECT 'rejection_breakdown', count(DISTINCT rejection_reason) FROM quarantine
    UNION ALL SELECT 'revenue_by_tier', 2
    UNION ALL SELECT 'top_products', least(5, count(DISTINCT folded)) FROM clean
    UNION ALL SELECT 'malformed_email_sample', least(10, count(*))
              FROM quarantine WHERE rejection_reason = 'Malformed Email'
    UNION ALL SELECT 'boundary_violations', least(10, count(*))
              FROM quarantine WHERE rejection_reason IN ('Invalid Quantity', 'Invalid Price')
    UNION ALL SELECT 'processing_latency', 1
    UNION ALL SELECT 'recoverable_revenue', least(1, count(*))
              FROM quarantine WHERE rejection_reason = 'Malformed Email'
    UNION ALL SELECT 'product_error_hotspots', least(5, count(*))
              FROM (SELECT DISTINCT folded, rejection_reason FROM quarantine)
    UNION ALL SELECT 'daily_throughput', least(1, count(*)) FROM clean
    UNION ALL SELECT 'top_email_domains',
                     least(5, count(DISTINCT lower(split_part(customer_email, '@', 2)))) FROM clean
    UNION ALL SELECT 'corruption_by_weekday', count(*)
              FROM (SELECT DISTINCT dayofweek(transaction_date) FROM quarantine)
    UNION ALL SELECT 'top_blocked_transactions', least(10, count(*)) FROM quarantine
    UNION ALL SELECT 'missing_value_records', count(*)
              FROM quarantine WHERE rejection_reason = 'Missing/Null Values'
)
