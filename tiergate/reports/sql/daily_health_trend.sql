WITH days AS (
    SELECT CAST(transaction_date AS DATE) AS sale_date, count(*) AS total_rows,
           count(*) - count(rejection_reason) AS clean_rows
    FROM sales
    WHERE transaction_date IS NOT NULL
    GROUP BY ALL
), weeks AS (
    SELECT *, CAST(sum(total_rows) OVER week AS BIGINT) AS week_rows,
           CAST(sum(clean_rows) OVER week AS BIGINT) AS week_clean
    FROM days
    WINDOW week AS (ORDER BY sale_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
)
SELECT sale_date, total_rows, clean_rows,
       CAST((20000 * clean_rows + total_rows) // (2 * total_rows) * 0.01 AS DECIMAL(5,2))
           AS health_pct,
       CAST((20000 * week_clean + week_rows) // (2 * week_rows) * 0.01 AS DECIMAL(5,2))
           AS week_health_pct,
       $STATUS AS status
FROM weeks
