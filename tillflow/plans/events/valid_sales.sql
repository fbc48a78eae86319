SELECT message_id, event_id, "timestamp", platform, product_name, total, event_time
FROM messages
WHERE event_type = 'sale' AND total IS NOT NULL
