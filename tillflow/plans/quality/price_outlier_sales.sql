WITH medians AS (
    SELECT product_name, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM sales
    WHERE product_name IS NOT NULL AND unit_price IS NOT NULL
    GROUP BY ALL
),
bounds AS (
    SELECT product_name, median_price, if(isfinite(price_min), price_min, median_price / 2) AS lower_bound,
           if(isfinite(price_max), price_max, median_price * 2) AS upper_bound
    FROM medians
    LEFT JOIN product_catalog USING (product_name)
)
SELECT event_id, platform, product_name, unit_price, median_price, lower_bound, upper_bound,
       if(unit_price < lower_bound, 'low', 'high') AS direction
FROM sales
JOIN bounds USING (product_name)
WHERE unit_price < lower_bound OR unit_price > upper_bound
