WITH snapshots (deliveries, complete_before) AS (
    VALUES (1, TIMESTAMP '2025-04-29'), (2, TIMESTAMP '2025-04-30'), (3, TIMESTAMP 'infinity')
),
marks AS (
    SELECT *, (SELECT max(event_time) FROM live_sales WHERE broker_time < complete_before) - INTERVAL 2 MINUTE AS mark
    FROM snapshots
),
counted AS (
    SELECT * FROM live_sales
    WHERE NOT EXISTS (SELECT 1 FROM marks WHERE complete_before <= broker_time AND window_end <= mark)
)
SELECT deliveries, 'revenue' AS section, platform, sum(cents) / 100 AS revenue
FROM marks
JOIN counted ON window_end <= mark AND platform IS NOT NULL
GROUP BY ALL
UNION ALL BY NAME
SELECT deliveries, 'alerts' AS section, platform, "timestamp", alert_type, message, event_id
FROM snapshots
JOIN live_alerts ON broker_time < complete_before
