WITH products AS (
    SELECT product_name AS product, sum(cents) AS earned
    FROM sales
    WHERE product_name IS NOT NULL
    GROUP BY ALL
    HAVING earned > 0
),
ranked AS (
    SELECT *, row_number() OVER best_first AS place, sum(earned) OVER best_first AS so_far,
           sum(earned) OVER () AS overall
    FROM products
    WINDOW best_first AS (ORDER BY earned DESC, product)
)
SELECT product, earned / 100 AS revenue, place, so_far / overall AS cumulative_share,
       CASE
           WHEN (so_far - earned) * 100 < overall * 80 THEN 'A'
           WHEN (so_far - earned) * 100 < overall * 95 THEN 'B'
           ELSE 'C'
       END AS abc_class
FROM ranked
