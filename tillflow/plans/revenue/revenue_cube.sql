SELECT grouping(platform, region, payment_method)::INTEGER AS rolled_up, platform, region, payment_method,
       sum(cents) / 100 AS revenue, count(*) AS sale_count, count(DISTINCT customer_id) AS customer_count,
       sum(cents) / 100 / count(*) AS average_ticket
FROM sales
WHERE total IS NOT NULL
GROUP BY CUBE (platform, region, payment_method)
HAVING count(*) > 0
