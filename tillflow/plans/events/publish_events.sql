SELECT event_id, strftime(event_time, '%Y-%m-%dT%H:%M:%S.%f') AS "timestamp", platform, event_type, product_id,
       product_name, category, quantity, unit_price, total, customer_id, region, payment_method, stock_quantity,
       warehouse, session_id, device_type, referrer
FROM history
