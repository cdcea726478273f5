WITH listed AS (
    SELECT product_id, count(*) AS entries,
           list(list_price ORDER BY list_price)[(count(*) + 1) // 2] AS usual_listed
    FROM list_prices
    WHERE list_price > 0
    GROUP BY product_id
), paid AS (
    SELECT product_id, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS usual_paid
    FROM clean
    JOIN product_catalog AS known ON lower(rtrim(known.product_name, ' ')) = folded
    WHERE unit_price > 0
    GROUP BY product_id
), usual_prices AS (
    SELECT product_id,
           CAST(coalesce(if(entries < 3, usual_paid, NULL), usual_listed) AS DECIMAL(29,2)) AS usual
    FROM listed
    LEFT JOIN paid USING (product_id)
)
SELECT price_id
FROM list_prices
JOIN usual_prices USING (product_id)
WHERE list_price > 0 AND list_price NOT BETWEEN 0.2 * usual AND 5 * usual
