WITH paying AS (
    SELECT customer_id, sum(order_total)::DECIMAL(22, 2) AS total_spent
    FROM linked_orders GROUP BY customer_id HAVING total_spent > 0
)
SELECT *, row_number() OVER ranking AS place,
       (sum(total_spent) OVER ranking)::DECIMAL(22, 2) AS cumulative_spent,
       (sum(total_spent) OVER ranking)::DOUBLE / (sum(total_spent) OVER ())::DOUBLE
           AS cumulative_share
FROM paying
WINDOW ranking AS (ORDER BY total_spent DESC, customer_id)
