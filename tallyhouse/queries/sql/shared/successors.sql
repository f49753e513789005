-- The request that counts for each old id.
SELECT old_id, first(new_id ORDER BY requested_at DESC, new_id) AS new_id
FROM customer_rekeys
WHERE old_id <> new_id
GROUP BY old_id
