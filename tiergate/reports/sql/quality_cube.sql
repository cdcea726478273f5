WITH categories AS (
    SELECT lower(rtrim(product_name, ' ')) AS folded, first(category ORDER BY product_id) AS listed
    FROM product_catalog
    GROUP BY ALL
), labelled AS (
    SELECT source_system, coalesce(listed, 'unknown') AS category,
           coalesce(rejection_reason, 'Clean') AS outcome, value
    FROM messages
    LEFT JOIN categories USING (folded)
)
SELECT source_system, category, outcome, count(*) AS message_count,
       coalesce(sum(abs(value)), 0) AS total_value
FROM labelled
GROUP BY CUBE (source_system, category, outcome)
HAVING count(*) > 0
