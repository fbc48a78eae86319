WITH runs AS (
    SELECT *, broker_time < TIMESTAMP '2025-04-30' AS in_first_run,
           window_start < TIMESTAMP '2025-04-28' AS is_history,
           event_id IS NOT NULL AND row_number() OVER (PARTITION BY event_id ORDER BY broker_time, message_id) > 1
               AS is_resend,
           window_end <= coalesce(max(event_time) FILTER (in_first_run) OVER () - INTERVAL 2 MINUTE, '-infinity')
               AS closed_first
    FROM live_sales
),
stages AS (SELECT unnest([1, 2, 3, 4, 5]) AS stage),
stored AS (
    SELECT stage, platform, window_start, cents, 0 AS alerts
    FROM stages, runs
    WHERE CASE
        WHEN NOT closed_first THEN stage = 5 AND window_end <= watermark
        WHEN is_history THEN in_first_run AND stage = 1
        ELSE in_first_run AND (stage < 3 OR NOT is_resend)
    END
    UNION ALL
    SELECT stage, platform, date_trunc('minute', event_time), cents, 0
    FROM stages, sales
    WHERE stage > 1 AND total IS NOT NULL AND event_time < TIMESTAMP '2025-04-28'
    UNION ALL
    SELECT stage, platform, NULL, 0, 1 FROM stages, live_alerts WHERE stage = 5 OR broker_time < TIMESTAMP '2025-04-30'
)
SELECT stage, platform, count(DISTINCT window_start) AS window_count, sum(cents) / 100 AS revenue,
       sum(alerts)::BIGINT AS alert_count
FROM stored
GROUP BY ALL
