SELECT seq, customer_id, customer_name, mobile_number, region, error FROM cleaned_customers
