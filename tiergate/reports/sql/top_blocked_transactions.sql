SELECT transaction_id, product_name, abs(value) AS blocked_value, rejection_reason
FROM quarantine
ORDER BY blocked_value DESC NULLS LAST, transaction_id NULLS FIRST, product_name NULLS FIRST,
         rejection_reason
LIMIT 10
