SELECT seq, order_time, date_trunc('second', order_time) AS stored_time,
       strftime(order_time, '%Y-%m') AS month
FROM iso_times
