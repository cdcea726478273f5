WITH received AS (
    SELECT batch_id, count(*) AS n, sum(value) AS amount FROM messages GROUP BY ALL
)
SELECT batch_id, declared_rows, coalesce(n, 0) AS received_rows, declared_amount,
       coalesce(amount, 0) AS received_amount,
       CASE WHEN sent_at IS NULL THEN 'undeclared'
            WHEN received_rows = 0 THEN 'not_received'
            WHEN received_rows < declared_rows THEN 'short'
            WHEN received_rows > declared_rows THEN 'excess'
            WHEN received_amount <> declared_amount THEN 'amount_differs'
            ELSE 'ok'
       END AS verdict
FROM load_batches
FULL JOIN received USING (batch_id)
