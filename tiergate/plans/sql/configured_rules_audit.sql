-- Every sale is tried against every rule; patterns must be valid in both dialects.
WITH tried AS (
    SELECT *,
           CASE field_name WHEN 'transaction_id' THEN transaction_id WHEN 'quantity' THEN quantity
                           WHEN 'unit_price' THEN unit_price END AS number,
           CASE field_name WHEN 'product_name' THEN product_name
                           WHEN 'customer_email' THEN customer_email END AS text,
           CASE field_name WHEN 'transaction_date' THEN transaction_date END AS time
    FROM (SELECT row_number() OVER () AS sale, * FROM raw_sales), quality_rules
    WHERE field_name IN ('transaction_id', 'product_name', 'quantity', 'unit_price',
                         'customer_email', 'transaction_date')
)
SELECT rule_set, $SALE_FIELDS, rule_id, reason AS rejection_reason
FROM tried
WHERE CASE check_kind
          WHEN 'not_null' THEN number IS NULL AND text IS NULL AND time IS NULL
          WHEN 'above' THEN number <= limit_value
          WHEN 'at_least' THEN number < limit_value
          WHEN 'at_most' THEN number > limit_value
          WHEN 'min_length' THEN length(text) < limit_value
          WHEN 'max_length' THEN length(text) > limit_value
          WHEN 'matches' THEN NOT try(regexp_full_match(text, regex_text))
      END
QUALIFY row_number() OVER (PARTITION BY rule_set, sale ORDER BY priority, rule_id) = 1
