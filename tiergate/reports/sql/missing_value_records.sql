SELECT transaction_id, transaction_date, quantity, unit_price, customer_email
FROM quarantine
WHERE rejection_reason = 'Missing/Null Values'
ORDER BY transaction_date DESC NULLS LAST
