WITH totals AS (
    SELECT platform, event_time::DATE AS sale_date, product_name AS product, sum(cents) AS cents
    FROM live_sales
    WHERE platform IS NOT NULL AND product_name IS NOT NULL
    GROUP BY ALL
)
SELECT platform, sale_date,
       (row_number() OVER (PARTITION BY platform, sale_date ORDER BY cents DESC, product))::INTEGER AS place,
       product, cents / 100 AS revenue
FROM totals
QUALIFY place <= 10
