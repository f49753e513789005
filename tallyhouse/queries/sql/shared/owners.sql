-- The stored customer who owns each phone.
SELECT * FROM stored_customers
WHERE mobile_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY mobile_number ORDER BY customer_id) = 1
