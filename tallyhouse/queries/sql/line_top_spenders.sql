SELECT customer_id, customer_name, sum(total_amount)::DECIMAL(22, 2) AS total_spent
FROM line_pairs
WHERE order_date_time >= TIMESTAMP '2025-12-02'
GROUP BY ALL
ORDER BY total_spent DESC, customer_id, customer_name
LIMIT 10
