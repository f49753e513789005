SELECT region, sum(total_amount)::DECIMAL(22, 2) AS total_revenue
FROM line_pairs
GROUP BY ALL
ORDER BY total_revenue DESC, region
