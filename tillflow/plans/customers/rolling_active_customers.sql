WITH activity AS (
    SELECT DISTINCT platform, customer_id, event_time::DATE AS active_on,
           min(event_time::DATE) OVER (PARTITION BY platform, customer_id) AS first_active_on
    FROM history
    WHERE platform IS NOT NULL AND customer_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT platform, activity_date,
       count(DISTINCT customer_id) FILTER (active_on = activity_date) AS active_1d,
       count(DISTINCT customer_id) FILTER (active_on >= activity_date - 6) AS active_7d,
       count(DISTINCT customer_id) AS active_28d,
       count(DISTINCT customer_id) FILTER (first_active_on = activity_date) AS new_customers
FROM (SELECT DISTINCT platform, active_on AS activity_date FROM activity)
JOIN activity USING (platform)
WHERE active_on BETWEEN activity_date - 27 AND activity_date
GROUP BY ALL
