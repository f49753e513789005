SELECT ['region_month', 'region', 'month', 'all'][grouping(region, month) + 1] AS level,
       region, month, count(*) AS orders_count, count(DISTINCT customer_id) AS customers_count,
       sum(order_total)::DECIMAL(22, 2) AS total_revenue
FROM (SELECT *, strftime(order_date_time, '%Y-%m') AS month FROM linked_orders)
GROUP BY CUBE (region, month)
HAVING count(*) > 0
