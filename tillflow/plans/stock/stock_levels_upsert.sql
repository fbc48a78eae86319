SELECT platform, product_name, warehouse, stock_quantity, event_time AS updated_at
FROM (SELECT * FROM stock UNION ALL BY NAME SELECT * FROM messages WHERE event_type = 'stock_update')
WHERE platform IS NOT NULL AND product_name IS NOT NULL AND warehouse IS NOT NULL
  AND event_time IS NOT NULL AND stock_quantity IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY platform, product_name, warehouse
    ORDER BY event_time DESC, event_id DESC NULLS LAST, stock_quantity DESC
) = 1
