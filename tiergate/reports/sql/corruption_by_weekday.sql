SELECT CAST(dayofweek(transaction_date) + 1 AS INTEGER) AS day_of_week,
       count(*) AS corrupted_records_count
FROM quarantine
GROUP BY ALL
ORDER BY corrupted_records_count DESC, day_of_week NULLS FIRST
