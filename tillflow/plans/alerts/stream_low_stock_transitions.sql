WITH accepted AS (
    SELECT * FROM messages
    WHERE event_type = 'stock_update' AND platform IS NOT NULL AND product_name IS NOT NULL AND warehouse IS NOT NULL
      AND event_time IS NOT NULL AND stock_quantity IS NOT NULL
    QUALIFY event_time > coalesce(max(event_time) OVER (
        PARTITION BY platform, product_name, warehouse ORDER BY broker_time, message_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), '-infinity')
)
SELECT message_id, platform, product_name, warehouse, if(stock_quantity < 10, 'LOW_STOCK', 'RESTOCKED') AS alert_type,
       stock_quantity, event_time
FROM accepted
QUALIFY (stock_quantity < 10) <> lag(stock_quantity < 10, 1, false) OVER (
    PARTITION BY platform, product_name, warehouse ORDER BY broker_time, message_id
)
