WITH runs AS (
    SELECT CAST(received_at AS DATE) AS run_date, count(*) AS extracted_rows,
           count(*) - count(rejection_reason) AS clean_rows,
           count(*) FILTER (rejection_reason = 'Missing/Null Values') AS missing_rows,
           count(*) FILTER (rejection_reason = 'Invalid Quantity') AS bad_quantity_rows,
           count(*) FILTER (rejection_reason = 'Invalid Price') AS bad_price_rows,
           count(*) FILTER (rejection_reason = 'Malformed Email') AS bad_email_rows
    FROM messages
    GROUP BY ALL
)
SELECT *,
       CAST((20000 * clean_rows + extracted_rows) // (2 * extracted_rows) * 0.01 AS DECIMAL(5,2))
           AS health_pct,
       CAST(CAST(sum(20000 * clean_rows + extracted_rows) OVER so_far
                 // sum(2 * extracted_rows) OVER so_far AS BIGINT) * 0.01 AS DECIMAL(5,2))
           AS health_to_date_pct
FROM runs
WINDOW so_far AS (ORDER BY run_date)
