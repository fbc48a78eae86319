WITH states AS (
    SELECT platform, product_name, moment, max(stock_quantity) <= 0 AS is_out
    FROM (SELECT DISTINCT platform, product_name, event_time AS moment FROM levels)
    JOIN levels USING (platform, product_name)
    WHERE event_time <= moment AND moment < holds_until
    GROUP BY ALL
),
turns AS (
    SELECT * FROM states
    QUALIFY is_out IS DISTINCT FROM lag(is_out) OVER (PARTITION BY platform, product_name ORDER BY moment)
),
periods AS (
    SELECT platform, product_name, moment AS out_from,
           lead(moment) OVER (PARTITION BY platform, product_name ORDER BY moment) AS out_until
    FROM turns
    QUALIFY is_out
)
SELECT periods.*, count(event_time) AS view_count, count(DISTINCT customer_id) AS viewers
FROM periods
LEFT JOIN page_views
  ON page_views.platform = periods.platform AND page_views.product_name = periods.product_name
 AND event_time >= out_from AND event_time < coalesce(out_until, 'infinity')
GROUP BY ALL
