WITH arrivals AS (
    SELECT window_end, cents,
           max(event_time) OVER (
               ORDER BY broker_time, message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS newest
    FROM live_sales
)
SELECT delay_minutes, (SELECT count(*) FROM arrivals) AS sale_count, count(newest) AS lost_sales,
       coalesce(sum(cents), 0) / 100 AS lost_revenue
FROM (SELECT unnest([0, 1, 2, 5, 15, 60, 360, 1440]) AS delay_minutes)
LEFT JOIN arrivals ON window_end + to_minutes(delay_minutes) <= newest
GROUP BY delay_minutes
