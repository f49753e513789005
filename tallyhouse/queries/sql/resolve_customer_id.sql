SELECT file_id, order_id, mobile_number, customer_id
FROM headers LEFT JOIN owners USING (mobile_number)
