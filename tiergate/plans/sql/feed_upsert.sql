SELECT $SALE_FIELDS, rejection_reason, message_id
FROM messages
QUALIFY transaction_id IS NULL OR row_number() OVER (
    PARTITION BY transaction_id ORDER BY received_at DESC, message_id DESC
) = 1
UNION ALL
SELECT $SALE_FIELDS, rejection_reason, NULL
FROM sales
ANTI JOIN sales_feed USING (transaction_id)
