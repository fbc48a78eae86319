SELECT platform, sum(cents) / 100 AS revenue
FROM closed_minutes
WHERE platform IS NOT NULL
GROUP BY ALL
ORDER BY platform
