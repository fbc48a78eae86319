WITH periods AS (
    SELECT *, 'hour' AS grain, date_trunc('hour', event_time) AS period_start, INTERVAL 1 HOUR AS length FROM live_sales
    UNION ALL
    SELECT *, 'day', date_trunc('day', event_time), INTERVAL 1 DAY FROM live_sales
)
SELECT grain, period_start, platform, region, sum(cents) / 100 AS total_revenue, count(*) AS sale_count
FROM periods
WHERE period_start + length <= watermark
GROUP BY ALL
