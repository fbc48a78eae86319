SELECT seen.customer_id, seen.platform, seen.product_name, seen.event_time AS viewed_at,
       min(purchases.event_time) AS bought_at
FROM page_views AS seen
LEFT JOIN purchases
  ON purchases.customer_id = seen.customer_id AND purchases.platform = seen.platform
 AND purchases.product_name = seen.product_name
 AND purchases.event_time BETWEEN seen.event_time AND seen.event_time + INTERVAL 1 HOUR
WHERE seen.customer_id IS NOT NULL AND seen.platform IS NOT NULL AND seen.product_name IS NOT NULL
  AND seen.event_time IS NOT NULL
GROUP BY ALL
