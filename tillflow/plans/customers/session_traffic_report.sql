WITH sessions AS (
    SELECT event_time::DATE AS session_date, referrer, device_type,
           count(DISTINCT (event_time, event_id)) OVER whole AS depth, count(customer_id) OVER whole > 0 AS signed_in,
           epoch_us(max(event_time) OVER whole) - epoch_us(event_time) AS micros
    FROM page_views
    WHERE session_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW whole AS (PARTITION BY session_id)
    QUALIFY row_number() OVER (
        whole ORDER BY event_time, event_id NULLS FIRST, referrer NULLS FIRST, device_type NULLS FIRST
    ) = 1
)
SELECT session_date, referrer, device_type, count(*) AS session_count, count(*) FILTER (depth = 1) AS bounce_count,
       count(*) FILTER (signed_in) AS signed_in_count, sum(depth)::BIGINT AS view_count,
       avg(micros) / 1000000 AS average_seconds
FROM sessions
GROUP BY ALL
