WITH weeks AS (
    SELECT date_trunc('week', event_time)::DATE AS week_start, category, product_name AS product, sum(cents) AS cents
    FROM sales
    JOIN product_catalog USING (product_name)
    WHERE event_time IS NOT NULL AND total IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY week_start, category ORDER BY cents DESC, product))::INTEGER AS place
    FROM weeks
)
SELECT ranked.week_start, ranked.category, ranked.place, ranked.product, ranked.cents / 100 AS revenue,
       earlier.place AS previous_place
FROM ranked
LEFT JOIN ranked AS earlier ON earlier.product = ranked.product AND earlier.week_start = ranked.week_start - 7
WHERE ranked.place <= 5
