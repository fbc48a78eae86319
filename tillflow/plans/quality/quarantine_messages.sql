SELECT message_id,
       CASE
           WHEN body IS NULL THEN 'unreadable'
           WHEN event_type IS NULL OR event_type NOT IN ('sale', 'stock_update', 'product_view') THEN 'unknown_type'
           WHEN event_id IS NULL THEN 'no_event_id'
           WHEN event_time IS NULL THEN 'bad_time'
           WHEN platform IS NULL THEN 'no_platform'
           WHEN product_name IS NULL THEN 'no_product'
           WHEN event_type = 'sale' AND total IS NULL THEN 'no_total'
           WHEN event_type = 'stock_update' AND stock_quantity IS NULL THEN 'no_stock_quantity'
       END AS reason,
       event_id, event_type
FROM messages
WHERE reason IS NOT NULL
