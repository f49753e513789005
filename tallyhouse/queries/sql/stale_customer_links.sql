SELECT order_id, o.customer_id, o.mobile_number AS order_phone, c.mobile_number AS customer_phone,
       owners.customer_id AS phone_owner_id, order_total
FROM stored_orders o
JOIN stored_customers c USING (customer_id)
LEFT JOIN owners ON owners.mobile_number = o.mobile_number
WHERE o.mobile_number IS NOT NULL AND o.mobile_number IS DISTINCT FROM c.mobile_number
