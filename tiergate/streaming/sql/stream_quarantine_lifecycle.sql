WITH versions AS (
    SELECT *, row_number() OVER in_order AS place,
           count(rejection_reason) OVER in_order AS rejected_so_far
    FROM messages
    WHERE transaction_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY transaction_id ORDER BY received_at, message_id)
)
SELECT transaction_id, min(received_at) AS first_rejected_at,
       first(rejection_reason ORDER BY place) AS first_reason,
       count(rejection_reason) AS rejected_messages,
       min(received_at) FILTER (rejection_reason IS NULL) AS resolved_at,
       last(rejection_reason ORDER BY place) IS NOT NULL AS is_open
FROM versions
WHERE rejected_so_far > 0
GROUP BY transaction_id
