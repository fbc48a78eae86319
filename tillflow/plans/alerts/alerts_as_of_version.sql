WITH versions (version, complete_before) AS (
    VALUES (0, TIMESTAMP '2025-04-29'), (1, TIMESTAMP '2025-04-30'), (2, TIMESTAMP 'infinity')
)
SELECT version, platform, alert_type, count(*) AS alert_count
FROM versions
JOIN live_alerts ON broker_time < complete_before
GROUP BY ALL
