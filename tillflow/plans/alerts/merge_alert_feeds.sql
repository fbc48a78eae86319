SELECT event_id, event_time, platform, 'LOW_STOCK' AS alert_type, product_name, stock_quantity, warehouse
FROM stock
WHERE stock_quantity < 10
UNION ALL BY NAME
SELECT event_id, event_time, platform, 'HIGH_TICKET' AS alert_type, product_name, total, customer_id
FROM sales
WHERE total > 3000
