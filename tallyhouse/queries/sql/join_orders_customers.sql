SELECT * FROM linked_orders
