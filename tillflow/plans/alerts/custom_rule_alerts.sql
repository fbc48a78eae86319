WITH matches AS (
    SELECT *, 'LOW_STOCK' AS alert_type FROM messages WHERE event_type = 'stock_update' AND stock_quantity < 25
    UNION ALL SELECT *, 'OUT_OF_STOCK' FROM messages WHERE event_type = 'stock_update' AND stock_quantity <= 0
    UNION ALL SELECT *, 'HIGH_TICKET' FROM messages WHERE event_type = 'sale' AND total > 5000
    UNION ALL SELECT *, 'REFUND' FROM messages WHERE event_type = 'sale' AND total < 0
    UNION ALL SELECT *, 'BULK_ORDER' FROM messages WHERE event_type = 'sale' AND quantity >= 5
)
SELECT message_id, alert_type, event_id, platform, alert_type || ': ' || product_name AS message
FROM matches
