-- Walks backwards from the ends of the chains; accounts that are never reached are in loops.
WITH RECURSIVE reached AS (
    SELECT account_id, if(merged_into IS NULL, 'resolved', 'orphaned') AS resolution,
           if(merged_into IS NULL, account_id, NULL) AS surviving_id,
           if(merged_into IS NULL, CAST(0 AS BIGINT), NULL) AS hops
    FROM customer_accounts
    WHERE merged_into IS NULL OR merged_into NOT IN (SELECT account_id FROM customer_accounts)
    UNION ALL
    SELECT merged.account_id, resolution, surviving_id, hops + 1
    FROM reached
    JOIN customer_accounts AS merged ON merged.merged_into = reached.account_id
)
SELECT account_id, coalesce(resolution, 'loop') AS resolution, surviving_id, hops
FROM customer_accounts
LEFT JOIN reached USING (account_id)
