SELECT phone_last10 AS mobile_number, count(*) AS approx_lines,
       (sum(count(*)) OVER ())::BIGINT AS total_lines
FROM phones
WHERE feed = 'orders' AND phone_last10 IS NOT NULL
GROUP BY phone_last10
QUALIFY count(*) * 1000 >= total_lines
