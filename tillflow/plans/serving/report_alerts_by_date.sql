SELECT event_time::DATE AS alert_date, "timestamp", platform, alert_type, message, event_id
FROM live_alerts
WHERE alert_date BETWEEN DATE '2025-04-29' AND DATE '2025-04-30'
