WITH dated AS (
    SELECT *, date_trunc('week', min(event_time) OVER (PARTITION BY customer_id))::DATE AS cohort_week FROM purchases
),
cohorts AS (
    SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL
)
SELECT cohort_week, ((event_time::DATE - cohort_week) // 7)::INTEGER AS week_number, cohort_size,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / cohort_size AS retention,
       sum(cents) / 100 AS revenue
FROM dated
JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week_number, cohort_size
