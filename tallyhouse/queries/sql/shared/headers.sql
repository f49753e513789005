-- One row per file and order.
SELECT file_id, order_id,
       first(mobile_number ORDER BY seq) FILTER (mobile_number IS NOT NULL) AS mobile_number,
       first(order_date_time ORDER BY seq) FILTER (order_date_time IS NOT NULL) AS order_date_time,
       max(total_amount) AS order_total,
       count(*) AS line_count
FROM accepted_lines
WHERE order_id IS NOT NULL
GROUP BY file_id, order_id
