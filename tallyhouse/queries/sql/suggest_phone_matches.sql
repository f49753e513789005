WITH unknown AS (
    SELECT mobile_number AS order_phone, count(*) AS orders_count
    FROM stored_orders ANTI JOIN stored_customers USING (mobile_number)
    WHERE customer_id IS NULL
    GROUP BY mobile_number
)
SELECT order_phone, customer_id, mobile_number AS customer_phone, orders_count,
       count(*) OVER (PARTITION BY order_phone) AS candidate_count
FROM (SELECT *, unnest([order_phone[:7], '-' || order_phone[8:]]) AS half FROM unknown)
JOIN phone_halves USING (half)
WHERE length(order_phone) = length(mobile_number)
  AND len([i FOR i IN range(1, length(order_phone) + 1) IF order_phone[i] <> mobile_number[i]]) = 1
