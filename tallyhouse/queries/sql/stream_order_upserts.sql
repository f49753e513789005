SELECT * EXCLUDE (created_at) FROM upserted_orders
