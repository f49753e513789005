WITH counted AS (
    SELECT *, order_date_time::DATE + unnest(range(1, 31))::INT AS period_end
    FROM current_orders WHERE customer_id IS NOT NULL
)
SELECT period_end,
       (row_number() OVER (PARTITION BY period_end
                           ORDER BY sum(order_total) DESC, customer_id))::INT AS place,
       customer_id, customer_name, sum(order_total)::DECIMAL(22, 2) AS total_spent
FROM counted
WHERE isodow(period_end) = 1
GROUP BY period_end, customer_id, customer_name
QUALIFY place <= 10
