WITH counted AS (
    SELECT *, order_date_time::DATE + unnest(range(30))::INT AS day
    FROM linked_orders WHERE order_total IS NOT NULL
)
SELECT day, region,
       (row_number() OVER (PARTITION BY day, region
                           ORDER BY sum(order_total) DESC, customer_id))::INT AS place,
       customer_id, customer_name, sum(order_total)::DECIMAL(22, 2) AS total_spent
FROM counted
WHERE year(day) = 2024
GROUP BY day, region, customer_id, customer_name
QUALIFY place <= 5
