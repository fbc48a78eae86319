WITH covering AS (
    SELECT platform, cents, watermark,
           time_bucket(INTERVAL 10 SECOND, event_time) - to_seconds(unnest(range(0, 60, 10))) AS window_start
    FROM live_sales
)
SELECT platform, window_start, window_start + INTERVAL 1 MINUTE AS window_end, sum(cents) / 100 AS total_revenue
FROM covering
WHERE window_start + INTERVAL 1 MINUTE <= watermark
GROUP BY ALL
