WITH critical AS (
    SELECT CAST(transaction_date AS DATE) AS sale_date
    FROM sales
    WHERE transaction_date IS NOT NULL
    GROUP BY ALL
    HAVING count(rejection_reason) * 10 > count(*) * 3
), starts AS (
    SELECT sale_date AS first_date
    FROM critical
    WHERE sale_date - 1 NOT IN (SELECT sale_date FROM critical)
), outcomes AS (
    SELECT first_date, rejection_reason, max(sale_date) AS last_date, count(*) AS n,
           sum(abs(value)) AS value,
           list_position(
               ['Missing/Null Values', 'Invalid Quantity', 'Invalid Price', 'Malformed Email'],
               rejection_reason
           ) AS priority
    FROM critical
    ASOF JOIN starts ON sale_date >= first_date
    JOIN sales ON CAST(transaction_date AS DATE) = sale_date
    GROUP BY first_date, rejection_reason
)
SELECT first_date, max(last_date) AS last_date, CAST(sum(n) AS BIGINT) AS total_rows,
       CAST(sum(n) FILTER (rejection_reason IS NOT NULL) AS BIGINT) AS quarantined_rows,
       first(rejection_reason ORDER BY n DESC, priority) FILTER (rejection_reason IS NOT NULL)
           AS main_reason,
       coalesce(sum(value) FILTER (rejection_reason IS NOT NULL), 0) AS blocked_value
FROM outcomes
GROUP BY first_date
