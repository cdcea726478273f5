WITH records AS (
    SELECT *, $REASON AS reason, $VALUE AS value FROM (${landing_csv_ingest})
)
SELECT file_name, count(problem) AS unreadable_lines,
       count(line_no) FILTER (reason IS NULL) AS clean_rows,
       count(reason) FILTER (problem IS NULL) AS quarantine_rows,
       coalesce(sum(value) FILTER (reason IS NULL), 0) AS validated_revenue
FROM (SELECT DISTINCT file_name FROM landing_lines)
LEFT JOIN records USING (file_name)
GROUP BY file_name
