WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY broker_time, message_id) AS copy_number
    FROM messages
    WHERE event_id IS NOT NULL
)
SELECT event_id, count(*) AS copies, count(DISTINCT payload) AS variants, min(broker_time) AS first_seen,
       max(broker_time) AS last_seen,
       coalesce(sum(cents) FILTER (copy_number > 1 AND event_type = 'sale'), 0) / 100 AS extra_revenue
FROM numbered
GROUP BY ALL
HAVING copies > 1
