WITH items AS (
    SELECT *, created_at = max(created_at) OVER (PARTITION BY order_id) AS is_latest
    FROM stored_order_items
)
SELECT order_id, if(count(id) = 0, 'no_items', 'total_differs') AS problem, count(id) AS item_count,
       order_total, max(line_amount) FILTER (is_latest) AS items_total
FROM stored_orders LEFT JOIN items USING (order_id)
GROUP BY order_id, order_total
HAVING item_count = 0 OR order_total IS DISTINCT FROM items_total
