SELECT min(region) AS region, count(DISTINCT region) AS spelling_count, count(*) AS orders_count,
       sum(order_total)::DECIMAL(22, 2) AS total_revenue
FROM linked_orders
GROUP BY lower(strip_accents(rtrim(region, ' ')))
