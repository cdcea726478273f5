WITH dated AS (
    SELECT transaction_id,
           least((row_number() OVER (ORDER BY transaction_id) - 1) // 128,
                 count(*) OVER () // 128 - 1) AS block,
           min(CAST(transaction_date AS DATE)) AS first_date,
           max(CAST(transaction_date AS DATE)) AS last_date
    FROM raw_sales
    WHERE transaction_id IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY transaction_id
), blocks AS (
    SELECT block, list(first_date ORDER BY first_date) AS dates, count(*) AS n
    FROM dated
    GROUP BY block
), quartiles AS (
    SELECT block, dates[n // 4 + 1] AS early, dates[2 * n // 4 + 1] AS usual_date,
           dates[3 * n // 4 + 1] AS late
    FROM blocks
), judged AS (
    SELECT *, 3 * (late - early) + 2 AS margin FROM dated JOIN quartiles USING (block)
)
SELECT transaction_id, 'booked_late' AS finding, first_date AS sale_date, usual_date
FROM judged
WHERE early - first_date > margin
UNION ALL
SELECT transaction_id, 'dated_ahead', last_date, usual_date
FROM judged
WHERE last_date - late > margin
