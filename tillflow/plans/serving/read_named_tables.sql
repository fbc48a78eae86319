SELECT 'sales_realtime' AS table_name, count(*) AS row_count FROM closed_minutes
UNION ALL SELECT 'alerts', count(*) FROM live_alerts
UNION ALL SELECT unnest(['sales_daily', 'stock_levels', 'raw_events']), 0
