WITH observations AS (
    SELECT product_name, event_time, max(category) AS category
    FROM history
    WHERE product_name IS NOT NULL AND category IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT * FROM observations
    QUALIFY category IS DISTINCT FROM lag(category) OVER (PARTITION BY product_name ORDER BY event_time)
),
periods AS (
    SELECT product_name, event_time AS valid_from,
           lead(event_time) OVER (PARTITION BY product_name ORDER BY event_time) AS valid_to, category
    FROM changes
)
SELECT periods.*, coalesce(sum(cents), 0) / 100 AS revenue
FROM periods
LEFT JOIN sales
  ON sales.product_name = periods.product_name AND event_time >= valid_from
 AND event_time < coalesce(valid_to, 'infinity')
GROUP BY ALL
