SELECT *,
       CASE WHEN list_price IS NULL THEN 'no_list_price'
            WHEN unit_price < 0.7 * CAST(list_price AS DECIMAL(29,2)) THEN 'too_low'
            WHEN unit_price > 1.3 * CAST(list_price AS DECIMAL(29,2)) THEN 'too_high'
       END AS finding
FROM (SELECT $SALE_FIELDS, (${_list_price}) AS list_price FROM clean)
WHERE finding IS NOT NULL
