WITH delivered AS (
    SELECT *,
           1 + (broker_time >= TIMESTAMP '2025-04-29')::INT + (broker_time >= TIMESTAMP '2025-04-30')::INT AS delivery
    FROM messages
),
levels_so_far AS (
    SELECT upto AS delivery, platform, product_name, warehouse,
           first(stock_quantity ORDER BY event_time DESC, event_id DESC NULLS LAST, stock_quantity DESC) AS level
    FROM delivered JOIN (SELECT unnest([1, 2, 3]) AS upto) ON delivered.delivery <= upto
    WHERE event_type = 'stock_update' AND platform IS NOT NULL AND product_name IS NOT NULL AND warehouse IS NOT NULL
      AND event_time IS NOT NULL AND stock_quantity IS NOT NULL
    GROUP BY ALL
)
SELECT delivery, 'revenue' AS kind, platform, NULL AS product_name, NULL AS warehouse, NULL AS event_id,
       sum(sum(cents)) OVER (PARTITION BY platform ORDER BY delivery) / 100 AS value
FROM delivered
WHERE event_type = 'sale' AND total IS NOT NULL AND platform IS NOT NULL
GROUP BY delivery, platform
UNION ALL
SELECT delivery, 'LOW_STOCK', platform, product_name, NULL, event_id, stock_quantity
FROM delivered WHERE event_type = 'stock_update' AND stock_quantity < 10
UNION ALL
SELECT delivery, 'HIGH_TICKET', platform, product_name, NULL, event_id, total
FROM delivered WHERE event_type = 'sale' AND total > 3000
UNION ALL
SELECT delivery, 'stock', platform, product_name, warehouse, NULL, level
FROM levels_so_far
QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY platform, product_name, warehouse ORDER BY delivery)
