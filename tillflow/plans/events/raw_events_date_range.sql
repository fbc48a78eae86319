SELECT event_time::DATE AS event_date, event_type, platform, count(*) AS event_count, sum(cents) / 100 AS revenue
FROM history
WHERE event_time::DATE BETWEEN DATE '2025-04-07' AND DATE '2025-04-13'
GROUP BY ALL
