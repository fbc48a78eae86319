WITH hours AS (
    SELECT platform, date_trunc('hour', event_time) AS sold_in, sum(cents) / 100 AS revenue
    FROM sales
    WHERE platform IS NOT NULL AND event_time IS NOT NULL AND total IS NOT NULL
    GROUP BY ALL
),
judged AS (
    SELECT platform, unnest(range(TIMESTAMP '2025-03-17', TIMESTAMP '2025-04-28', INTERVAL 1 HOUR)) AS hour_start
    FROM (SELECT DISTINCT platform FROM hours)
),
compared AS (
    SELECT looks.*, coalesce(revenue, 0) AS amount
    FROM (SELECT *, unnest(range(15)) AS days_back FROM judged) AS looks
    LEFT JOIN hours ON hours.platform = looks.platform AND sold_in = hour_start - to_days(days_back)
),
baselines AS (
    SELECT platform, hour_start, max(amount) FILTER (days_back = 0) AS revenue,
           avg(amount) FILTER (days_back > 0) AS baseline_mean,
           stddev_samp(amount) FILTER (days_back > 0) AS baseline_stddev
    FROM compared
    GROUP BY ALL
    HAVING count(DISTINCT amount) FILTER (days_back > 0) > 1
)
SELECT *, (revenue - baseline_mean) / baseline_stddev AS z_score
FROM baselines
WHERE abs(z_score) > 3
