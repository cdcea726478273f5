WITH priced AS (
    SELECT $SALE_FIELDS, (${_list_price}) AS list_price
    FROM sales
    WHERE unit_price IS NULL OR unit_price < 0
), repaired AS (
    SELECT * REPLACE (coalesce(list_price, unit_price) AS unit_price), unit_price AS paid
    FROM priced
)
SELECT * EXCLUDE (paid) REPLACE (paid AS unit_price), $REASON AS new_reason FROM repaired
