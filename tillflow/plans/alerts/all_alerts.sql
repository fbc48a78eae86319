SELECT "timestamp", platform, alert_type, message, event_id
FROM live_alerts
