WITH deliveries AS (
    SELECT message_id, dense_rank() OVER (
        ORDER BY least(5, greatest(0, epoch_us(broker_time - TIMESTAMP '2025-04-28') // epoch_us(INTERVAL 12 HOUR)))
    ) AS delivery
    FROM payloads
),
delivered AS (
    SELECT * FROM live_sales JOIN deliveries USING (message_id)
),
marks AS (
    SELECT delivery, max(event_time) - INTERVAL 2 MINUTE AS mark FROM delivered GROUP BY ALL
)
SELECT platform, window_start, window_end, sum(cents) / 100 AS total_revenue
FROM delivered AS sale
WHERE window_end <= watermark
  AND NOT EXISTS (SELECT 1 FROM marks WHERE marks.delivery <= sale.delivery - 2 AND sale.window_end <= mark)
GROUP BY ALL
