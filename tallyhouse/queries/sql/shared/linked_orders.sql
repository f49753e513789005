-- The stored orders whose customer is stored.
SELECT o.*, customer_name, region
FROM stored_orders o JOIN stored_customers USING (customer_id)
