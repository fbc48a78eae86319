WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY product_name) AS size
    FROM (SELECT DISTINCT product_name, customer_id FROM page_views)
    WHERE product_name IS NOT NULL AND customer_id IS NOT NULL
)
SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS shared_customers,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM audiences AS a
JOIN audiences AS b ON a.customer_id = b.customer_id AND a.product_name < b.product_name
GROUP BY a.product_name, b.product_name, a.size, b.size
HAVING count(*) >= 3 AND 10 * count(*) >= 3 * (a.size + b.size - count(*))
