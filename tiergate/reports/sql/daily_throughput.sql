SELECT CAST(received_at AS DATE) AS processing_date, count(*) AS total_records_processed
FROM deliveries
WHERE rejection_reason IS NULL
GROUP BY ALL
ORDER BY processing_date DESC
