-- The versions of each customer.
WITH states AS (
    SELECT * FROM stored_customers UNION ALL BY NAME SELECT * FROM valid_customers
), changes AS (
    SELECT *, [customer_name, mobile_number, region] AS state FROM states
    QUALIFY state
        IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY seq NULLS FIRST)
)
SELECT customer_id, (row_number() OVER history)::INT AS version,
       customer_name, mobile_number, region,
       received_at AS valid_from, lead(received_at) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY customer_id ORDER BY seq NULLS FIRST)
