-- Every customer row, cleaned, with its error.
SELECT *,
       CASE WHEN customer_id = '' THEN 'blank_id'
            WHEN length(customer_id) > 64 OR length(customer_name) > 200 OR length(region) > 100
            THEN 'too_long' END AS error
FROM (SELECT seq, file_id, received_at,
             coalesce(customer_id, '') AS customer_id,
             coalesce(customer_name, '') AS customer_name,
             phone_last10 AS mobile_number,
             coalesce(nullif(raw_region, ''), 'Unknown') AS region
      FROM stripped_customers JOIN phones USING (seq)
      WHERE feed = 'customers')
