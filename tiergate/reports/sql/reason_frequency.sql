SELECT rejection_reason AS reason, count(*) AS frequency
FROM quarantine
GROUP BY ALL
ORDER BY frequency DESC, reason
