SELECT "timestamp", platform, alert_type, message, event_id
FROM live_alerts
WHERE broker_time >= TIMESTAMP '2025-04-29'
