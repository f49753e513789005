SELECT order_id, mobile_number, order_date_time, order_total,
       CASE WHEN mobile_number IS NULL THEN 'no_phone'
            WHEN mobile_number IN (SELECT mobile_number FROM stored_customers) THEN 'linkable'
            ELSE 'unknown_phone' END AS reason,
       nullif(count(mobile_number) OVER (PARTITION BY mobile_number), 0) AS waiting_orders
FROM stored_orders
WHERE customer_id IS NULL
