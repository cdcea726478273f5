WITH RECURSIVE marks AS (
    SELECT account_id, 'address ' || nullif(lower(rtrim(customer_email, ' ')), '') AS mark
    FROM customer_accounts
    UNION ALL
    SELECT account_id, 'card ' || loyalty_card
    FROM customer_accounts
    WHERE loyalty_card NOT IN ('', 'LC-0000000000')
), links AS MATERIALIZED (
    SELECT one.account_id AS here, other.account_id AS there
    FROM marks AS one
    JOIN marks AS other ON one.mark = other.mark AND one.account_id <> other.account_id
), reached AS (
    SELECT account_id, account_id AS origin FROM customer_accounts
    UNION
    SELECT there, origin FROM reached JOIN links ON here = account_id WHERE origin < there
)
SELECT account_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY account_id
