SELECT message_id, correction_id, messages.transaction_id, received_at,
       (epoch_us(corrected_at) - epoch_us(received_at)) // 1000000 AS wait_seconds
FROM messages
LEFT JOIN sales_corrections AS fix
    ON fix.transaction_id = messages.transaction_id
   AND corrected_at BETWEEN received_at AND received_at + INTERVAL 72 HOURS
WHERE rejection_reason IS NOT NULL
