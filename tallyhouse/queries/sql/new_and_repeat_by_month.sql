SELECT month, count(*) FILTER (order_number = 1) AS first_orders,
       count(*) FILTER (order_number > 1) AS repeat_orders,
       count(DISTINCT customer_id) FILTER (order_number > 1) AS repeat_buyers,
       coalesce(sum(order_total) FILTER (order_number = 1), 0)::DECIMAL(22, 2) AS first_revenue,
       coalesce(sum(order_total) FILTER (order_number > 1), 0)::DECIMAL(22, 2) AS repeat_revenue
FROM dated_orders
GROUP BY month
