WITH faults AS (
    SELECT list_filter([
               CASE WHEN rejection_reason = 'Missing/Null Values' THEN 1 END,
               CASE WHEN quantity <= 0 THEN 2 END,
               CASE WHEN unit_price < 0 THEN 3 END,
               CASE WHEN regexp_full_match(customer_email, $EMAIL_PATTERN) IS NOT TRUE THEN 4 END
           ], lambda rule: rule IS NOT NULL) AS broken
    FROM sales
)
SELECT priority, rule_name,
       (SELECT count(*) FROM faults WHERE coalesce(broken[1], 5) >= priority) AS reached_rows,
       (SELECT count(*) FROM faults WHERE broken[1] = priority) AS rejected_rows,
       (SELECT count(*) FROM faults WHERE list_contains(broken, priority)) AS violating_rows,
       (SELECT count(*) FROM faults WHERE broken = [priority]) AS sole_rows
FROM (VALUES (1, 'Missing/Null Values'), (2, 'Invalid Quantity'), (3, 'Invalid Price'),
             (4, 'Malformed Email')) AS rules(priority, rule_name)
