WITH paid AS (
    SELECT * FROM stored_orders WHERE order_total > 0
), usual AS (
    SELECT customer_id, count(*) AS orders_count,
           list_sort(list(order_total))[(count(*) + 1) // 2] AS median_total
    FROM paid GROUP BY customer_id
)
SELECT order_id, customer_id, order_total, median_total, orders_count
FROM paid JOIN usual USING (customer_id)
WHERE orders_count >= 5 AND order_total > 10 * median_total
