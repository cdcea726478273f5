WITH candidates AS (
    SELECT regexp_replace(address, '[^\p{L}\p{N}]', '', 'g') AS signature, min(address) AS known
    FROM (SELECT DISTINCT lower(customer_email) AS address FROM customer_accounts)
    WHERE regexp_full_match(address, $EMAIL_PATTERN) AND signature <> ''
    GROUP BY ALL
    HAVING count(*) = 1
), sole_versions AS (
    SELECT * FROM (SELECT DISTINCT * FROM quarantine WHERE transaction_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY transaction_id) = 1
), trusted_prices AS (
    SELECT * REPLACE (if(price_id IN (${_suspect_prices}), 0, list_price) AS list_price)
    FROM list_prices
), priced AS (
    WITH list_prices AS (FROM trusted_prices)
    SELECT *, (${_list_price}) AS listed_price FROM sole_versions
), fixes AS (
    SELECT $SALE_FIELDS,
           if(coalesce(unit_price, -1) < 0 AND listed_price > 0, listed_price, NULL) AS new_price,
           if(regexp_full_match(customer_email, $EMAIL_PATTERN), NULL, known) AS new_email
    FROM priced
    LEFT JOIN candidates
        ON signature = regexp_replace(lower(customer_email), '[^\p{L}\p{N}]', '', 'g')
), repaired AS (
    SELECT * REPLACE (
        coalesce(new_price, unit_price) AS unit_price,
        coalesce(new_email, customer_email) AS customer_email
    )
    FROM fixes
)
SELECT transaction_id AS correction_id, TIMESTAMP '2026-01-01 00:30:00' AS corrected_at,
       transaction_id, CAST(NULL AS VARCHAR) AS product_name, CAST(NULL AS INTEGER) AS quantity,
       new_price AS unit_price, new_email AS customer_email,
       CAST(NULL AS TIMESTAMP) AS transaction_date,
       concat_ws(
           ',', if(new_price IS NULL, NULL, 'list_price'), if(new_email IS NULL, NULL, 'address')
       ) AS steward_note
FROM (SELECT transaction_id, new_price, new_email FROM repaired WHERE $REASON IS NULL)
