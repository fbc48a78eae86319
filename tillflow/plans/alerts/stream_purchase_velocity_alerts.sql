WITH paid AS (
    SELECT DISTINCT event_id, customer_id, event_time, total, cents
    FROM live_sales
    WHERE total > 0 AND customer_id IS NOT NULL
),
moments AS (
    SELECT DISTINCT customer_id, event_time AS alert_at FROM paid
)
SELECT customer_id, alert_at, count(*) AS sale_count, sum(cents) / 100 AS amount
FROM moments
JOIN paid USING (customer_id)
WHERE event_time > alert_at - INTERVAL 10 MINUTE AND event_time <= alert_at
GROUP BY ALL
HAVING sale_count >= 3 AND amount > 3000
