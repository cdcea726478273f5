-- Walks backwards from the unmerged accounts, so loops and broken chains are never reached.
WITH RECURSIVE survivors AS (
    SELECT account_id, account_id AS surviving_id FROM customer_accounts WHERE merged_into IS NULL
    UNION ALL
    SELECT merged.account_id, surviving_id
    FROM survivors
    JOIN customer_accounts AS merged ON merged.merged_into = survivors.account_id
), matched AS (
    SELECT *,
           (SELECT min(product_id) FROM product_catalog AS known
            WHERE lower(rtrim(known.product_name, ' ')) = folded) AS product_id,
           (SELECT min(account_id) FROM customer_accounts AS known
            WHERE lower(rtrim(known.customer_email, ' ')) = lower(rtrim(clean.customer_email, ' '))
           ) AS account_id
    FROM clean
)
SELECT transaction_id, CAST(transaction_date AS DATE) AS sale_date, product_id,
       surviving_id AS account_id, quantity, value AS revenue
FROM matched
LEFT JOIN survivors USING (account_id)
