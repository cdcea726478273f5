SELECT count(*) - count(rejection_reason) AS total_clean,
       count(rejection_reason) AS total_quarantine,
       count(*) AS total_processed,
       CAST((20000 * total_clean + total_processed) // nullif(2 * total_processed, 0) * 0.01
            AS DECIMAL(5,2)) AS health_score_percentage
FROM sales
