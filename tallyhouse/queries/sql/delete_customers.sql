WITH deleted AS (
    SELECT customer_id FROM stored_customers SEMI JOIN customer_deletes USING (customer_id)
)
SELECT 'customers' AS table_name, customer_id AS row_key, customer_id, mobile_number,
       false AS changed
FROM stored_customers ANTI JOIN deleted USING (customer_id)
UNION ALL
SELECT 'orders', order_id, nullif(o.customer_id, d.customer_id), mobile_number,
       d.customer_id IS NOT NULL
FROM stored_orders o LEFT JOIN deleted d USING (customer_id)
