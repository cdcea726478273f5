SELECT transaction_id, product_name, quantity, unit_price, rejection_reason
FROM quarantine
WHERE rejection_reason IN ('Invalid Quantity', 'Invalid Price')
ORDER BY unit_price, quantity, transaction_id, product_name
LIMIT 10
