SELECT * FROM stored_orders WHERE order_date_time >= TIMESTAMP '2024-12-02'
