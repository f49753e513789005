SELECT strftime(order_date_time, '%Y-%m') AS month, count(*) AS total_orders
FROM stored_orders
GROUP BY ALL
ORDER BY month NULLS FIRST
