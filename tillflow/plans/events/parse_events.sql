SELECT message_id, event_id, "timestamp", platform, event_type, product_id, product_name, category, quantity,
       unit_price, total, customer_id, region, payment_method, stock_quantity, warehouse, session_id, device_type,
       referrer, event_time
FROM messages
