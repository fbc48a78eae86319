WITH runs AS (
    SELECT *, broker_time < TIMESTAMP '2025-04-29 12:00:30' AS in_first_run FROM live_sales
)
SELECT platform, window_start, window_end, sum(cents) / 100 AS total_revenue
FROM runs
WHERE window_end <= watermark
  AND (in_first_run OR window_end > (
      SELECT coalesce(max(event_time) - INTERVAL 2 MINUTE, '-infinity') FROM runs WHERE in_first_run
  ))
GROUP BY ALL
