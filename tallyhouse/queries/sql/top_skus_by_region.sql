WITH sales AS (
    SELECT region, strftime(order_date_time, '%Y-%m') AS month, sku_id,
           sum(coalesce(sku_count, 0))::BIGINT AS units, count(DISTINCT order_id) AS orders_count
    FROM stored_order_items JOIN linked_orders USING (order_id)
    WHERE sku_id IS NOT NULL AND order_date_time IS NOT NULL
    GROUP BY ALL
)
SELECT region, month,
       (row_number() OVER (PARTITION BY region, month ORDER BY units DESC, sku_id))::INT AS place,
       sku_id, units, orders_count
FROM sales
QUALIFY place <= 10
