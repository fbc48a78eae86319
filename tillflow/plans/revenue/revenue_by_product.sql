SELECT product_name AS product, sum(cents) / 100 AS revenue
FROM sales
WHERE product_name IS NOT NULL AND total IS NOT NULL
GROUP BY ALL
