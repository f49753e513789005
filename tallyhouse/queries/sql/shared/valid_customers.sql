SELECT * FROM cleaned_customers WHERE error IS NULL
