WITH owned AS (
    SELECT *, order_id <> first_value(order_id) OVER (PARTITION BY customer_id ORDER BY seq)
               AS is_later
    FROM accepted_lines JOIN owners USING (mobile_number)
    WHERE order_id IS NOT NULL
)
SELECT customer_id, count(DISTINCT order_id) AS orders_count,
       arg_min(order_id, seq) FILTER (is_later) AS second_order_id,
       arg_min(received_at, seq) FILTER (is_later) AS became_repeat_at
FROM owned
GROUP BY customer_id
HAVING orders_count >= 2
