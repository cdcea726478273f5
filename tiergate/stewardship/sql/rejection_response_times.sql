WITH known AS (
    SELECT * FROM messages
    WHERE transaction_id IS NOT NULL AND received_at <= TIMESTAMP '2026-01-29'
), rejections AS (
    SELECT * FROM known
    WHERE rejection_reason IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, message_id) = 1
), deadlines AS (
    SELECT *, received_at + to_hours(within_hours) AS deadline
    FROM (SELECT *, unnest([1, 6, 24, 72, 168]) AS within_hours FROM rejections)
), judged AS (
    SELECT rejection_reason, within_hours,
           EXISTS (
               SELECT 1 FROM known
               WHERE known.transaction_id = due.transaction_id
                 AND known.rejection_reason IS NULL
                 AND (known.received_at, known.message_id) > (due.received_at, due.message_id)
                 AND known.received_at <= due.deadline
           ) AS resent,
           EXISTS (
               SELECT 1 FROM sales_corrections AS fix
               WHERE fix.transaction_id = due.transaction_id
                 AND corrected_at BETWEEN due.received_at AND due.deadline
           ) AS corrected
    FROM deadlines AS due
    WHERE deadline <= TIMESTAMP '2026-01-29'
)
SELECT rejection_reason, within_hours, count(*) AS rejected_sales,
       count(*) FILTER (resent) AS resent_sales, count(*) FILTER (corrected) AS corrected_sales,
       CAST(
           (20000 * count(*) FILTER (resent OR corrected) + count(*)) // (2 * count(*)) * 0.01
           AS DECIMAL(5,2)
       ) AS answered_pct
FROM judged
GROUP BY rejection_reason, within_hours
