WITH firsts AS (
    SELECT customer_id, month AS cohort_month, order_date_time AS first_at,
           count(*) OVER (PARTITION BY month) AS cohort_size
    FROM dated_orders WHERE order_number = 1
)
SELECT cohort_month, date_diff('month', first_at, order_date_time)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention
FROM dated_orders JOIN firsts USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
