SELECT product_name AS product, sum(cents) / 100 AS revenue
FROM messages
WHERE event_type = 'sale' AND total IS NOT NULL AND product_name IS NOT NULL
GROUP BY ALL
ORDER BY revenue DESC, product
LIMIT 10
