SELECT * EXCLUDE (delivery_count) FROM upserted_orders
