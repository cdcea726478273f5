SELECT if(rejection_reason IS NULL, 'clean', 'quarantine') AS tier, $SALE_FIELDS, rejection_reason,
       CAST(sum(sign) AS BIGINT) AS copies
FROM (
    SELECT $SALE_FIELDS, rejection_reason, -1 AS sign FROM quarantine
    UNION ALL
    SELECT $SALE_FIELDS, new_reason, 1 FROM (${quarantine_replay})
)
GROUP BY ALL
HAVING copies <> 0
