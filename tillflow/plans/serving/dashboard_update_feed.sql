WITH deliveries AS (
    SELECT CASE
               WHEN broker_time < TIMESTAMP '2025-04-29' THEN 1
               WHEN broker_time < TIMESTAMP '2025-04-30' THEN 2
               ELSE 3
           END AS delivery,
           platform, sum(cents) AS cents
    FROM messages
    WHERE event_type = 'sale' AND total IS NOT NULL AND platform IS NOT NULL
    GROUP BY ALL
)
SELECT delivery, platform, sum(cents) OVER (PARTITION BY platform ORDER BY delivery) / 100 AS revenue
FROM deliveries
