SELECT strftime(order_date_time, '%Y-%m') AS month, count(DISTINCT order_id) AS total_orders
FROM accepted_lines
WHERE order_date_time IS NOT NULL
GROUP BY ALL
ORDER BY month
