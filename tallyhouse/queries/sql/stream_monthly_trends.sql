SELECT strftime(order_date_time, '%Y-%m') AS month, count(*) AS total_orders
FROM current_orders
GROUP BY ALL
