WITH RECURSIVE pairs AS (
    SELECT customer_id, mobile_number FROM stored_customers
    UNION
    SELECT customer_id, mobile_number FROM valid_customers
), reach AS (
    SELECT DISTINCT customer_id, customer_id AS other_id FROM pairs
    UNION
    SELECT reach.customer_id, b.customer_id
    FROM reach JOIN pairs a ON a.customer_id = other_id JOIN pairs b USING (mobile_number)
)
SELECT reach.customer_id, min(other_id) AS group_id, count(DISTINCT other_id) AS id_count,
       count(DISTINCT mobile_number) AS phone_count
FROM reach JOIN pairs ON pairs.customer_id = other_id
GROUP BY reach.customer_id
