WITH credited AS (
    SELECT any_value(order_total) AS order_total,
           last(region ORDER BY version)
               FILTER (valid_from IS NULL OR valid_from <= order_date_time) AS region_then,
           last(region ORDER BY version) AS region_now
    FROM upserted_orders JOIN versions USING (customer_id)
    WHERE order_date_time IS NOT NULL
    GROUP BY order_id
    HAVING bool_or(valid_from IS NULL OR valid_from <= order_date_time)
), sides AS (
    SELECT order_total, unnest([region_then, region_now]) AS region, unnest([false, true]) AS is_now
    FROM credited
)
SELECT region, count(*) FILTER (NOT is_now) AS orders_then,
       coalesce(sum(order_total) FILTER (NOT is_now), 0)::DECIMAL(22, 2) AS revenue_then,
       count(*) FILTER (is_now) AS orders_now,
       coalesce(sum(order_total) FILTER (is_now), 0)::DECIMAL(22, 2) AS revenue_now
FROM sides
GROUP BY region
