SELECT region, sum(order_total)::DECIMAL(22, 2) AS total_revenue
FROM linked_orders
GROUP BY ALL
ORDER BY total_revenue DESC NULLS LAST, region NULLS FIRST
