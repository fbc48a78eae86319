SELECT platform, sum(cents) / 100 AS revenue
FROM sales
WHERE platform IS NOT NULL AND total IS NOT NULL
GROUP BY ALL
ORDER BY platform
