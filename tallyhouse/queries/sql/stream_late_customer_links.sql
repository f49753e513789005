SELECT l.seq, order_id, l.mobile_number, c.customer_id,
       CASE WHEN c.seq IS NOT NULL
            THEN greatest(date_sub('second', l.received_at, c.received_at), 0) END AS wait_seconds
FROM accepted_lines l
LEFT JOIN valid_customers c
       ON c.mobile_number = l.mobile_number AND c.received_at <= l.received_at + INTERVAL 30 DAY
WHERE l.mobile_number IS NOT NULL AND l.mobile_number NOT IN (SELECT mobile_number FROM owners)
QUALIFY row_number() OVER (PARTITION BY l.seq ORDER BY c.received_at, c.seq) = 1
