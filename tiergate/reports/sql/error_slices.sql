WITH described AS (
    SELECT source_system, CAST(hour(received_at) AS INTEGER) AS received_hour,
           CAST(dayofweek(received_at) + 1 AS INTEGER) AS received_weekday, folded AS product,
           rejection_reason, count(*) OVER () AS all_messages,
           count(rejection_reason) OVER () AS all_rejected
    FROM messages
)
SELECT source_system, received_hour, received_weekday, product, count(*) AS message_count,
       count(rejection_reason) AS rejected_count,
       (rejected_count * max(all_messages)) / (message_count * max(all_rejected)) AS lift
FROM described
GROUP BY CUBE (source_system, received_hour, received_weekday, product)
HAVING bit_count(grouping(source_system, received_hour, received_weekday, product)) IN (2, 3)
   AND (grouping(product) = 1 OR product <> '')
   AND rejected_count > 0
   AND message_count >= 20
   AND message_count * 1000 >= max(all_messages)
   AND 2 * rejected_count * max(all_messages) >= 3 * message_count * max(all_rejected)
