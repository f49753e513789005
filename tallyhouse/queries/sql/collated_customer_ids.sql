SELECT customer_id, min(customer_id) OVER spellings AS canonical_id,
       count(*) OVER spellings AS spelling_count,
       customer_id IN (SELECT customer_id FROM stored_customers) AS is_stored
FROM (SELECT customer_id FROM stored_customers UNION SELECT customer_id FROM valid_customers)
WINDOW spellings AS (PARTITION BY lower(strip_accents(rtrim(customer_id, ' '))))
QUALIFY spelling_count > 1
