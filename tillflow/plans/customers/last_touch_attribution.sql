WITH paid AS (
    SELECT *, row_number() OVER () AS sale_number FROM sales WHERE total > 0
),
credited AS (
    SELECT paid.platform, referrer, device_type, cents
    FROM paid
    LEFT JOIN (SELECT * FROM page_views WHERE referrer IS NOT NULL) AS touch
      ON touch.customer_id = paid.customer_id AND touch.platform = paid.platform
     AND touch.event_time BETWEEN paid.event_time - INTERVAL 168 HOUR AND paid.event_time
    QUALIFY row_number() OVER (
        PARTITION BY sale_number
        ORDER BY touch.event_time DESC, touch.event_id DESC NULLS LAST, referrer DESC, device_type DESC NULLS LAST
    ) = 1
)
SELECT platform, referrer, device_type, count(*) AS sale_count, sum(cents) / 100 AS revenue
FROM credited
GROUP BY ALL
