SELECT region, count(*) AS orders_count, sum(order_total)::DECIMAL(22, 2) AS total_revenue
FROM current_orders
WHERE customer_id IS NOT NULL
GROUP BY region
