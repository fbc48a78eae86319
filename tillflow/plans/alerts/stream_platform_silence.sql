WITH gaps AS (
    SELECT platform, broker_time AS silent_from,
           lead(broker_time) OVER (PARTITION BY platform ORDER BY broker_time) AS resumed_at,
           max(broker_time) OVER () AS newest
    FROM (SELECT DISTINCT platform, broker_time FROM messages)
)
SELECT platform, silent_from, resumed_at,
       epoch_us(coalesce(resumed_at, newest) - silent_from) // 1000000 AS silent_seconds
FROM gaps
WHERE platform IS NOT NULL AND coalesce(resumed_at, newest) > silent_from + INTERVAL 30 MINUTE
