SELECT DISTINCT order_id, mobile_number, order_date_time, sku_id, sku_count, total_amount
FROM accepted_lines
