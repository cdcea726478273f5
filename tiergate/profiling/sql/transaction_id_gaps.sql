SELECT transaction_id + 1 AS gap_start, following - 1 AS gap_end,
       following - transaction_id - 1 AS missing_ids
FROM (
    SELECT transaction_id, lead(transaction_id) OVER (ORDER BY transaction_id) AS following
    FROM raw_sales
    WHERE transaction_id IS NOT NULL
)
WHERE following - transaction_id > 1
