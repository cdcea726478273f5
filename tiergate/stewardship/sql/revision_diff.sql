WITH sent AS (
    SELECT * FROM messages
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY received_at DESC, message_id DESC
    ) = 1
), staged AS (
    SELECT *, rejection_reason IS NULL AS was_clean FROM sales
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY transaction_date DESC NULLS LAST, product_name DESC NULLS LAST,
                 quantity DESC NULLS LAST, unit_price DESC NULLS LAST, customer_email DESC NULLS LAST
    ) = 1
), compared AS (
    SELECT transaction_id, was_clean, sent.rejection_reason IS NULL AS is_clean,
           concat_ws(
               ',',
               if(sent.product_name IS DISTINCT FROM staged.product_name, 'product_name', NULL),
               if(sent.quantity IS DISTINCT FROM staged.quantity, 'quantity', NULL),
               if(sent.unit_price IS DISTINCT FROM staged.unit_price, 'unit_price', NULL),
               if(sent.customer_email IS DISTINCT FROM staged.customer_email,
                  'customer_email', NULL),
               if(sent.transaction_date IS DISTINCT FROM staged.transaction_date,
                  'transaction_date', NULL)
           ) AS differing
    FROM sent
    LEFT JOIN staged USING (transaction_id)
)
SELECT transaction_id,
       CASE WHEN was_clean IS NULL THEN 'added' WHEN differing = '' THEN 'unchanged'
            ELSE 'changed' END AS change_kind,
       if(was_clean IS NULL, '', differing) AS changed_fields, was_clean, is_clean
FROM compared
