WITH RECURSIVE members AS (
    SELECT DISTINCT session_id, customer_id FROM page_views
),
links AS (
    SELECT DISTINCT a.customer_id, b.customer_id AS neighbour FROM members AS a JOIN members AS b USING (session_id)
),
spending AS (
    SELECT customer_id, coalesce(sum(cents), 0) AS cents FROM history WHERE customer_id IS NOT NULL GROUP BY ALL
),
reached AS (
    SELECT customer_id, customer_id AS origin FROM spending
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (customer_id) WHERE origin < neighbour
)
SELECT customer_id, group_id, count(*) OVER same_group AS group_size, sum(cents) OVER same_group / 100 AS group_revenue
FROM (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY ALL)
JOIN spending USING (customer_id)
WINDOW same_group AS (PARTITION BY group_id)
