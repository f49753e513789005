WITH per_order AS (
    SELECT order_id, count(*) AS lines, sum(total_amount) AS line_total
    FROM accepted_lines GROUP BY order_id
)
SELECT customer_id IS NOT NULL AS is_linked, region, count(*) AS orders_count,
       sum(lines)::BIGINT AS line_count,
       sum(order_total)::DECIMAL(22, 2) AS order_revenue,
       sum(line_total)::DECIMAL(22, 2) AS line_revenue,
       sum(line_total - order_total)::DECIMAL(22, 2) AS overcount
FROM current_orders JOIN per_order USING (order_id)
GROUP BY is_linked, region
