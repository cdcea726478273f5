WITH files AS (
    SELECT file_name, count(*) AS line_count,
           string_split('$SALE_FIELDS', ', ') AS expected,
           coalesce(string_split(nullif(
               lower(regexp_replace(max(line_text) FILTER (line_no = 1), '^\x{FEFF}', '')), ''
           ), ','), []) AS names
    FROM landing_lines
    GROUP BY file_name
), compared AS (
    SELECT *, list_filter(expected, lambda name: NOT list_contains(names, name)) AS missing,
           list_filter(names, lambda name: NOT list_contains(expected, name)) AS extra
    FROM files
)
SELECT file_name,
       CASE WHEN names = expected THEN 'ok'
            WHEN len(missing) = 0 AND len(names) = 6 THEN 'reordered'
            WHEN len(missing) = 6 THEN 'no_header'
            ELSE 'changed'
       END AS verdict,
       coalesce(array_to_string(missing, ','), '') AS missing_columns,
       coalesce(array_to_string(extra, ','), '') AS extra_columns,
       line_count
FROM compared
