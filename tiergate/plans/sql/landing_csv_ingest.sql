WITH split AS (
    SELECT file_name, line_no,
           file_name IN (
               SELECT file_name
               FROM landing_lines
               WHERE line_no = 1
                 AND lower(regexp_replace(line_text, '^\x{FEFF}', ''))
                     = replace('$SALE_FIELDS', ' ', '')
           ) AS has_header,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",\r\n]*),){6}') AS is_record,
           list_transform(
               regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda f: nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')
           ) AS f
    FROM landing_lines
    WHERE line_no > 1
), typed AS (
    SELECT *,
           if(f[1] SIMILAR TO '-?[0-9]+', try_cast(f[1] AS BIGINT), NULL) AS id,
           if(f[3] SIMILAR TO '-?[0-9]+', try_cast(f[3] AS INTEGER), NULL) AS units,
           if(f[4] SIMILAR TO '-?[0-9]+(\.[0-9]{1,2})?', try_cast(f[4] AS DECIMAL(18,2)), NULL)
               AS price,
           if(f[6] SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
              AND f[6] >= '0001', try_cast(f[6] AS TIMESTAMP), NULL) AS sold_at,
           CASE WHEN NOT has_header THEN 'bad_header'
                WHEN is_record IS NOT TRUE THEN 'bad_record'
                WHEN (f[1] IS NULL) <> (id IS NULL) OR (f[3] IS NULL) <> (units IS NULL)
                     OR (f[4] IS NULL) <> (price IS NULL) OR (f[6] IS NULL) <> (sold_at IS NULL)
                    THEN 'bad_value'
                WHEN length(f[2]) > 100 OR length(f[5]) > 150 THEN 'too_long'
           END AS problem
    FROM split
)
SELECT file_name, line_no, id AS transaction_id, f[2] AS product_name, units AS quantity,
       price AS unit_price, f[5] AS customer_email, sold_at AS transaction_date, problem
FROM typed
WHERE problem IS NULL
UNION ALL BY NAME
SELECT file_name, line_no, problem FROM typed WHERE problem IS NOT NULL
