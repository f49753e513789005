SELECT 'orders' AS child_table, order_id AS child_key, customer_id AS missing_key
FROM stored_orders ANTI JOIN stored_customers USING (customer_id)
WHERE customer_id IS NOT NULL
UNION ALL
SELECT 'order_items', id::TEXT, order_id
FROM stored_order_items ANTI JOIN stored_orders USING (order_id)
WHERE order_id IS NOT NULL
