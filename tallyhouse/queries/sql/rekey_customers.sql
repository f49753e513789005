WITH applied AS (
    SELECT * FROM successors
    WHERE old_id IN (SELECT customer_id FROM stored_customers)
      AND new_id NOT IN (SELECT customer_id FROM stored_customers)
      AND length(new_id) BETWEEN 1 AND 64
    QUALIFY count(*) OVER (PARTITION BY new_id) = 1
), former AS (
    SELECT 'customers' AS table_name, customer_id AS row_key, customer_id AS old_id
    FROM stored_customers
    UNION ALL
    SELECT 'orders', order_id, customer_id FROM stored_orders
)
SELECT table_name, row_key, coalesce(new_id, old_id) AS customer_id, new_id IS NOT NULL AS changed
FROM former LEFT JOIN applied USING (old_id)
