SELECT order_date_time::DATE AS day,
       count(DISTINCT order_id) FILTER (NOT is_late) AS on_time_orders,
       count(*) FILTER (NOT is_late) AS on_time_lines, count(*) FILTER (is_late) AS late_lines
FROM (SELECT *, received_at > order_date_time + INTERVAL 72 HOUR AS is_late FROM accepted_lines)
WHERE order_date_time IS NOT NULL
GROUP BY day
