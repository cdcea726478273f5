WITH keyed AS (
    SELECT regexp_replace(lower(customer_email), '[^\p{L}\p{N}]', '', 'g') AS customer_key,
           transaction_date, rejection_reason IS NOT NULL AS rejected
    FROM sales
    WHERE customer_key <> '' AND transaction_date IS NOT NULL
), customers AS (
    SELECT customer_key, count(*) AS total_rows, count(*) FILTER (rejected) AS quarantined_rows
    FROM keyed
    GROUP BY customer_key
), placed AS (
    SELECT *,
           row_number() OVER (PARTITION BY customer_key ORDER BY transaction_date, rejected) AS place
    FROM keyed
), streaks AS (
    SELECT customer_key, count(*) AS longest_streak, min(transaction_date) AS streak_start
    FROM (
        SELECT *, place - row_number() OVER (PARTITION BY customer_key ORDER BY place) AS streak
        FROM placed
        WHERE rejected
    )
    GROUP BY customer_key, streak
)
SELECT *
FROM customers
JOIN streaks USING (customer_key)
WHERE longest_streak >= 3
QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY longest_streak DESC, streak_start) = 1
