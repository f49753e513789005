SELECT order_id, customer_id, order_number, lag(order_id) OVER history AS previous_order_id,
       date_sub('second', lag(order_date_time) OVER history, order_date_time) AS gap_seconds,
       (sum(coalesce(order_total, 0)) OVER history)::DECIMAL(22, 2) AS spent_so_far
FROM dated_orders
WINDOW history AS (PARTITION BY customer_id ORDER BY order_number)
