WITH centred AS (
    SELECT *, quantile_disc(unit_price, 0.5) OVER (PARTITION BY folded) AS median_price
    FROM clean
    QUALIFY count(*) OVER (PARTITION BY folded) >= 20
)
SELECT $SALE_FIELDS, median_price,
       CAST(quantile_disc(abs(unit_price - median_price), 0.5) OVER (PARTITION BY folded)
            AS DECIMAL(18,2)) AS median_deviation
FROM centred
QUALIFY median_deviation > 0
    AND abs(unit_price - median_price) > 6 * CAST(median_deviation AS DECIMAL(29,2))
