-- The stored orders with a customer id and a time, numbered per customer.
SELECT *, strftime(order_date_time, '%Y-%m') AS month,
       row_number() OVER (PARTITION BY customer_id ORDER BY order_date_time, order_id)
           AS order_number
FROM stored_orders
WHERE customer_id IS NOT NULL AND order_date_time IS NOT NULL
