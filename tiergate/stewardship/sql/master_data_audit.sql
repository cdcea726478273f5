WITH products AS (
    SELECT 'product_catalog' AS table_name, product_id AS record_id, unnest([
        if(product_id > min(product_id) OVER (PARTITION BY lower(rtrim(product_name, ' '))),
           'repeated_name', NULL),
        if(category IS NULL, 'no_category', NULL),
        if(product_id NOT IN (SELECT product_id FROM list_prices WHERE list_price IS NOT NULL),
           'never_priced', NULL)
    ]) AS finding
    FROM product_catalog
), prices AS (
    SELECT 'list_prices', price_id, unnest([
        if(product_id NOT IN (SELECT product_id FROM product_catalog), 'unknown_product', NULL),
        if(list_price > 0, NULL, 'no_positive_price'),
        if(price_id > min(price_id) OVER (PARTITION BY product_id, valid_from),
           'same_start_as_previous', NULL),
        if(price_id IN (${_suspect_prices}), 'price_jump', NULL)
    ])
    FROM list_prices
), accounts AS (
    SELECT 'customer_accounts', account_id, unnest([
        CASE WHEN coalesce(rtrim(customer_email, ' '), '') = '' THEN 'no_address'
             WHEN NOT regexp_full_match(customer_email, $EMAIL_PATTERN) THEN 'malformed_address'
        END,
        if(merged_into NOT IN (SELECT account_id FROM customer_accounts),
           'merged_into_unknown', NULL)
    ])
    FROM customer_accounts
)
SELECT * FROM (FROM products UNION ALL FROM prices UNION ALL FROM accounts) WHERE finding IS NOT NULL
