SELECT o.* REPLACE (coalesce(o.customer_id, c.customer_id) AS customer_id),
       o.customer_id IS NULL AND c.customer_id IS NOT NULL AS backfilled
FROM stored_orders o LEFT JOIN owners c USING (mobile_number)
