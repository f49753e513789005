-- The stored orders after the order feed.
WITH sent AS (
    SELECT order_id, count(*) AS delivery_count,
           first(customer_id ORDER BY file_id) AS customer_id,
           last(mobile_number ORDER BY file_id) AS mobile_number,
           last(order_date_time ORDER BY file_id) AS order_date_time,
           last(order_total ORDER BY file_id) AS order_total
    FROM headers LEFT JOIN owners USING (mobile_number)
    WHERE length(order_id) <= 64
    GROUP BY order_id
)
SELECT order_id, sent.mobile_number,
       if(old.order_id IS NULL, sent.customer_id, old.customer_id) AS customer_id,
       sent.order_date_time, sent.order_total,
       coalesce(old.created_at, TIMESTAMP '2026-01-01') AS created_at, delivery_count
FROM sent LEFT JOIN stored_orders old USING (order_id)
UNION ALL
SELECT *, 0 FROM stored_orders ANTI JOIN sent USING (order_id)
