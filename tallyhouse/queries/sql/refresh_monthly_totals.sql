WITH moves AS (
    SELECT old.order_id IS NOT NULL AS was_stored,
           strftime(old.order_date_time, '%Y-%m') AS old_month, old.order_total AS old_total,
           strftime(new.order_date_time, '%Y-%m') AS new_month, new.order_total AS new_total,
           was_stored AND old_month IS DISTINCT FROM new_month AS moved
    FROM upserted_orders new LEFT JOIN stored_orders old USING (order_id)
), sides AS (
    SELECT old_month AS month, false AS is_after, * FROM moves WHERE was_stored
    UNION ALL
    SELECT new_month, true, * FROM moves
)
SELECT month, count(*) FILTER (NOT is_after) AS orders_before,
       count(*) FILTER (NOT was_stored) AS orders_new,
       count(*) FILTER (moved AND is_after) AS moved_in,
       count(*) FILTER (moved AND NOT is_after) AS moved_out,
       count(*) FILTER (is_after) AS orders_after,
       coalesce(sum(old_total) FILTER (NOT is_after), 0)::DECIMAL(22, 2) AS revenue_before,
       coalesce(sum(new_total) FILTER (is_after), 0)::DECIMAL(22, 2) AS revenue_after
FROM sides
GROUP BY month
