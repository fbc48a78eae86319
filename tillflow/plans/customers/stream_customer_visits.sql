WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER (
               PARTITION BY customer_id, platform ORDER BY event_time
           ) + INTERVAL 30 MINUTE AS returns
    FROM page_views
    WHERE customer_id IS NOT NULL AND platform IS NOT NULL AND event_time IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (returns) OVER (PARTITION BY customer_id, platform ORDER BY event_time) AS visit
    FROM marked
)
SELECT customer_id, platform, min(event_time) AS first_view_at, max(event_time) AS last_view_at, count(*) AS view_count,
       count(DISTINCT product_name) AS product_count
FROM numbered
GROUP BY customer_id, platform, visit
