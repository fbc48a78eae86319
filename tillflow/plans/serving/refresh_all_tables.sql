WITH figures AS (
    SELECT platform, count(*) AS message_count FROM messages GROUP BY ALL
    UNION ALL BY NAME
    SELECT platform, count(*) AS alert_count FROM live_alerts GROUP BY ALL
    UNION ALL BY NAME
    SELECT platform, count(DISTINCT (product_name, warehouse)) AS stock_rows
    FROM messages
    WHERE event_type = 'stock_update' AND platform IS NOT NULL AND product_name IS NOT NULL AND warehouse IS NOT NULL
      AND event_time IS NOT NULL AND stock_quantity IS NOT NULL
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT platform, count(*) AS closed_windows, sum(cents) AS cents,
           count(DISTINCT timezone('America/Sao_Paulo', timezone('UTC', window_start))::DATE) AS sale_days
    FROM closed_minutes
    GROUP BY ALL
)
SELECT platform, max(message_count) AS message_count, coalesce(max(alert_count), 0) AS alert_count,
       coalesce(max(stock_rows), 0) AS stock_rows, coalesce(max(closed_windows), 0) AS closed_windows,
       coalesce(max(sale_days), 0) AS sale_days, coalesce(max(cents), 0) / 100 AS revenue
FROM figures
GROUP BY ALL
