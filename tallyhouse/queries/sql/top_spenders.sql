SELECT customer_name, sum(order_total)::DECIMAL(22, 2) AS total_spent
FROM linked_orders
WHERE order_date_time >= TIMESTAMP '2024-12-02'
GROUP BY ALL
ORDER BY total_spent DESC NULLS LAST, customer_name NULLS FIRST
LIMIT 5
