-- DuckDB measures edits in bytes, so each pair is first respelled with one byte per code point.
WITH listed AS (
    SELECT product_id, product_name, lower(rtrim(product_name, ' ')) AS known FROM product_catalog
), unknown AS (
    SELECT folded AS unknown_name, count(*) AS row_count
    FROM sales
    WHERE folded <> '' AND folded NOT IN (SELECT known FROM listed)
    GROUP BY ALL
), pairs AS (
    SELECT *, regexp_extract_all(unknown_name, '(?s).') AS a, regexp_extract_all(known, '(?s).') AS b,
           list_distinct(a || b) AS alphabet
    FROM unknown, listed
    WHERE abs(length(unknown_name) - length(known)) <= 2 AND levenshtein(unknown_name, known) <= 8
), nearest AS (
    SELECT unknown_name, product_id, product_name AS suggested_name,
           CAST(levenshtein(
               coalesce(array_to_string([chr(list_position(alphabet, c)) FOR c IN a], ''), ''),
               coalesce(array_to_string([chr(list_position(alphabet, c)) FOR c IN b], ''), '')
           ) AS INTEGER) AS edit_distance
    FROM pairs
    WHERE edit_distance <= 2
    QUALIFY row_number() OVER (PARTITION BY unknown_name ORDER BY edit_distance, product_id) = 1
)
SELECT * FROM unknown LEFT JOIN nearest USING (unknown_name)
