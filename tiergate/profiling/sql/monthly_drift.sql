WITH cells AS (
    SELECT unnest(['quantity', 'unit_price']) AS field_name, unnest([quantity, unit_price]) AS cell,
           date_trunc('month', transaction_date) AS month
    FROM clean
), cuts AS (
    SELECT field_name,
           list_transform(range(1, 10), lambda k: ascending[(k * len(ascending) + 9) // 10]) AS cuts
    FROM (SELECT field_name, list(cell ORDER BY cell) AS ascending FROM cells GROUP BY ALL)
), shares AS (
    SELECT field_name, month, band, count(*) AS row_count,
           (count(*) FILTER (own_band = band) + 0.5) / (count(*) + 5) AS share
    FROM (
        SELECT field_name, month, len(list_filter(cuts, lambda cut: cut < cell)) AS own_band,
               unnest(range(10)) AS band
        FROM cells
        JOIN cuts USING (field_name)
    )
    GROUP BY field_name, month, band
)
SELECT now.field_name, strftime(now.month, '%Y-%m') AS sale_month, now.row_count,
       sum((now.share - earlier.share) * ln(now.share / earlier.share) ORDER BY now.band)
           AS stability_index
FROM shares AS now
JOIN shares AS earlier
    ON now.field_name = earlier.field_name AND now.band = earlier.band
   AND now.month = earlier.month + INTERVAL 1 MONTH
GROUP BY ALL
