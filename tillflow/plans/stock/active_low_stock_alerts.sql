WITH marked AS (
    SELECT *, stock_quantity >= 10 AND lag(stock_quantity) OVER in_order < 10 AS ends_episode,
           max(stock_quantity) OVER (in_order ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) < 10 AS is_current
    FROM levels
    WINDOW in_order AS (PARTITION BY platform, product_name, warehouse ORDER BY event_time)
)
SELECT platform, product_name, warehouse, arg_max(stock_quantity, event_time) AS stock_quantity,
       max(event_time) AS updated_at, min(event_time) FILTER (is_current) AS low_since,
       count(*) FILTER (is_current) AS low_readings, count(*) FILTER (ends_episode) AS earlier_episodes
FROM marked
GROUP BY ALL
HAVING low_readings > 0
