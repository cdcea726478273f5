SELECT rejection_reason, row_number() OVER ranking AS review_rank, transaction_id,
       abs(value) AS blocked_value, sum(abs(value)) OVER ranking AS running_value
FROM quarantine
WHERE value <> 0
WINDOW ranking AS (
    PARTITION BY rejection_reason
    ORDER BY abs(value) DESC, transaction_id NULLS FIRST
    ROWS UNBOUNDED PRECEDING
)
QUALIFY 5 * (running_value - blocked_value)
        < 4 * sum(abs(value)) OVER (PARTITION BY rejection_reason)
