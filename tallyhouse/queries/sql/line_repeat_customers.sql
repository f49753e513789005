SELECT customer_id, count(DISTINCT order_id) AS orders_count
FROM line_pairs
GROUP BY ALL
HAVING orders_count >= 2
