SELECT file_id, order_id, count(*) AS line_count, count(DISTINCT mobile_number) AS phone_count,
       count(DISTINCT order_date_time) AS time_count, count(DISTINCT total_amount) AS amount_count,
       min(total_amount) AS min_amount, max(total_amount) AS max_amount
FROM accepted_lines
WHERE order_id IS NOT NULL
GROUP BY file_id, order_id
HAVING greatest(phone_count, time_count, amount_count) > 1
