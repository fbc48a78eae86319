WITH prices AS (
    SELECT product_name, date_trunc('week', event_time)::DATE AS week_start, platform,
           (unit_price::VARCHAR::DECIMAL(18, 2) * 100)::BIGINT AS price
    FROM sales
    WHERE platform IS NOT NULL AND product_name IS NOT NULL AND event_time IS NOT NULL AND unit_price > 0
      AND quantity > 0
    QUALIFY row_number() OVER (PARTITION BY product_name, week_start, platform ORDER BY event_time DESC, unit_price) = 1
)
SELECT product_name, week_start, count(*) AS platform_count,
       first(platform ORDER BY price, platform) AS cheapest_platform, min(price) / 100 AS lowest_price,
       first(platform ORDER BY price DESC, platform) AS dearest_platform, max(price) / 100 AS highest_price,
       (max(price) - min(price)) / 100 AS price_gap
FROM prices
GROUP BY ALL
HAVING platform_count > 1
