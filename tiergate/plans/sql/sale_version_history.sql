WITH starts AS (
    SELECT *
    FROM messages
    WHERE transaction_id IS NOT NULL
    QUALIFY ($SALE_FIELDS) IS DISTINCT FROM lag(($SALE_FIELDS)) OVER (
        PARTITION BY transaction_id ORDER BY received_at, message_id
    )
)
SELECT $SALE_FIELDS, row_number() OVER history AS version_no, message_id,
       received_at AS valid_from, lead(received_at) OVER history AS valid_to,
       if(rejection_reason IS NULL, 'clean', 'quarantine') AS tier
FROM starts
WINDOW history AS (PARTITION BY transaction_id ORDER BY received_at, message_id)
