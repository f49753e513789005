WITH loads AS (
    SELECT order_id, created_at,
           list_sort(list([sku_id, sku_count::TEXT, line_amount::TEXT])) AS content
    FROM stored_order_items
    GROUP BY order_id, created_at
), reloads AS (
    SELECT * FROM loads QUALIFY created_at > min(created_at) OVER (PARTITION BY order_id, content)
)
SELECT * FROM stored_order_items ANTI JOIN reloads USING (order_id, created_at)
