WITH timed AS (
    SELECT *, date_trunc('minute', event_time) AS window_start,
           row_number() OVER (
               PARTITION BY event_id ORDER BY received_at DESC, total DESC, event_time DESC, platform DESC NULLS LAST
           ) AS recency
    FROM sales
    WHERE event_time IS NOT NULL AND total IS NOT NULL
),
windows AS (
    SELECT platform, window_start,
           sum(cents) FILTER (received_at < window_start + INTERVAL 3 MINUTE) / 100 AS stored_revenue,
           sum(cents) FILTER (event_id IS NULL OR recency = 1) / 100 AS correct_revenue
    FROM timed
    GROUP BY ALL
)
SELECT *,
       CASE
           WHEN stored_revenue IS NULL THEN 'insert'
           WHEN correct_revenue IS NULL THEN 'delete'
           ELSE 'update'
       END AS repair
FROM windows
WHERE stored_revenue IS DISTINCT FROM correct_revenue
