SELECT customer_id, customer_name, region, count(order_id) AS orders_count,
       count(order_id) > 1 AS is_repeat,
       coalesce(sum(order_total), 0)::DECIMAL(22, 2) AS total_spent,
       coalesce(sum(order_total) FILTER (order_date_time >= TIMESTAMP '2024-12-02'), 0)
           ::DECIMAL(22, 2) AS recent_spent,
       min(order_date_time) AS first_order_at, max(order_date_time) AS last_order_at
FROM stored_customers LEFT JOIN stored_orders USING (customer_id)
GROUP BY customer_id, customer_name, region
