SELECT platform, date_trunc('minute', event_time) AS window_start,
       date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end, sum(cents) / 100 AS total_revenue
FROM sales
WHERE event_time IS NOT NULL AND total IS NOT NULL
GROUP BY ALL
