WITH RECURSIVE items AS (
    SELECT DISTINCT customer_id, event_time::DATE AS bought_on, product_name
    FROM purchases
    WHERE product_name IS NOT NULL
),
baskets AS (
    SELECT count(DISTINCT (customer_id, bought_on)) AS n FROM items
),
shares AS (
    SELECT *, count(*) OVER (PARTITION BY product_name) / (SELECT n FROM baskets) AS share FROM items
),
subsets AS (
    SELECT customer_id, bought_on, [product_name] AS products, share AS chance FROM shares
    UNION ALL
    SELECT customer_id, bought_on, list_append(products, product_name), chance * share
    FROM subsets
    JOIN shares USING (customer_id, bought_on)
    WHERE product_name > products[-1] AND len(products) < 4
)
SELECT products, len(products)::INTEGER AS set_size, count(*) AS basket_count,
       count(*) / (SELECT n FROM baskets) / max(chance) AS lift
FROM subsets
WHERE len(products) > 1
GROUP BY products
HAVING count(*) >= 3
