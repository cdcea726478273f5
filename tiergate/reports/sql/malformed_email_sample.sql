SELECT transaction_id, customer_email, received_at AS processed_at
FROM deliveries
WHERE rejection_reason = 'Malformed Email'
ORDER BY received_at DESC, transaction_id, customer_email
LIMIT 10
