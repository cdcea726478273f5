WITH candidates AS (
    SELECT regexp_replace(address, '[^\p{L}\p{N}]', '', 'g') AS signature, list(address) AS found
    FROM (SELECT DISTINCT lower(customer_email) AS address FROM customer_accounts)
    WHERE regexp_full_match(address, $EMAIL_PATTERN) AND signature <> ''
    GROUP BY ALL
)
SELECT transaction_id, customer_email, coalesce(len(found), 0) AS candidate_count,
       if(len(found) = 1, found[1], NULL) AS repaired_email,
       if(len(found) = 1, value, NULL) AS recovered_value
FROM quarantine
LEFT JOIN candidates ON signature = regexp_replace(lower(customer_email), '[^\p{L}\p{N}]', '', 'g')
WHERE rejection_reason = 'Malformed Email'
