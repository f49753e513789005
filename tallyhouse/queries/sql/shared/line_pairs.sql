-- Each accepted line with every customer row that has its full phone.
SELECT coalesce(customer_id, '') AS customer_id, coalesce(customer_name, '') AS customer_name,
       coalesce(region, '') AS region, order_id, order_date_time, total_amount
FROM customer_feed c
JOIN phones p ON p.feed = 'customers' AND p.seq = c.seq
JOIN accepted_lines l ON l.phone_or_null = coalesce(p.phone_full, '')
