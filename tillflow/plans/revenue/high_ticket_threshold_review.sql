WITH platforms AS (
    SELECT platform, count(*) AS n, list(total ORDER BY total) AS totals,
           count(*) FILTER (total > 3000) AS high_ticket_count,
           sum(if(total > 3000, cents, 0)) / 100 AS high_ticket_revenue
    FROM sales
    WHERE platform IS NOT NULL AND total IS NOT NULL
    GROUP BY ALL
)
SELECT platform, n AS sale_count, totals[(n + 1) // 2] AS p50, totals[(9 * n + 9) // 10] AS p90,
       totals[(99 * n + 99) // 100] AS p99, totals[(999 * n + 999) // 1000] AS p999, high_ticket_count,
       high_ticket_revenue
FROM platforms
