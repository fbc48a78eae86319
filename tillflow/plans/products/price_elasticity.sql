WITH points AS (
    SELECT category, product_name,
           if(min(unit_price) OVER product < max(unit_price) OVER product,
              ln(unit_price) - avg(ln(unit_price)) OVER product, 0) AS x,
           if(min(quantity) OVER product < max(quantity) OVER product, ln(quantity) - avg(ln(quantity)) OVER product,
              0) AS y
    FROM sales
    JOIN product_catalog USING (product_name)
    WHERE quantity > 0 AND unit_price > 0 AND category IS NOT NULL
      AND if(isfinite(price_min), unit_price >= price_min, true)
      AND if(isfinite(price_max), unit_price <= price_max, true)
    WINDOW product AS (PARTITION BY product_name)
)
SELECT category, count(*) AS sale_count, count(DISTINCT product_name) AS product_count,
       sum(x * y) / nullif(sum(x * x), 0) AS elasticity
FROM points
GROUP BY ALL
