SELECT platform, product_name, warehouse, stock_quantity, event_time AS updated_at
FROM levels
WHERE holds_until = 'infinity'
