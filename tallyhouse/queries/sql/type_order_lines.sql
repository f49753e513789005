SELECT seq, t.file_id, a.order_id, a.mobile_number, a.order_date_time, a.sku_id, a.sku_count,
       a.total_amount, a.amount_double, t.error
FROM typed_lines t LEFT JOIN accepted_lines a USING (seq)
