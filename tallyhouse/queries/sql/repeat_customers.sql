SELECT customer_id, customer_name, count(*) AS orders_count
FROM linked_orders
GROUP BY ALL
HAVING count(*) >= 2
