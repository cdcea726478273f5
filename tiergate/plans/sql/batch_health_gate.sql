SELECT *, $STATUS AS status,
       if(status = 'CRITICAL', 0, clean_rows) AS published_clean,
       if(status = 'CRITICAL', 0, total_rows - clean_rows) AS published_quarantine,
       if(status = 'CRITICAL', total_rows, 0) AS held_rows
FROM (
    SELECT batch_id, count(*) AS total_rows, count(*) - count(rejection_reason) AS clean_rows
    FROM messages
    GROUP BY ALL
)
