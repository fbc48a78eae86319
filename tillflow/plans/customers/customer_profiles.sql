WITH owners AS (
    SELECT session_id, min(customer_id) AS owner FROM page_views GROUP BY ALL HAVING count(DISTINCT customer_id) = 1
),
events AS (
    SELECT coalesce(customer_id, owner) AS customer, event_time, category, customer_id IS NULL AS is_anonymous
    FROM page_views LEFT JOIN owners USING (session_id)
    UNION ALL BY NAME
    SELECT customer_id AS customer, event_time, cents FROM sales
)
SELECT customer AS customer_id, min(event_time) AS first_seen, max(event_time) AS last_seen,
       count(is_anonymous) AS view_count, count(*) FILTER (is_anonymous) AS anonymous_views,
       first(category ORDER BY views DESC, category) FILTER (category IS NOT NULL) AS top_category,
       count(cents) AS sale_count, coalesce(sum(cents), 0) / 100 AS revenue
FROM (SELECT *, count(*) OVER (PARTITION BY customer, category) AS views FROM events)
WHERE customer IS NOT NULL
GROUP BY ALL
