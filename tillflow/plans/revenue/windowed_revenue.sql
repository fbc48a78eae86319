SELECT platform, window_start, window_end, sum(cents) / 100 AS total_revenue
FROM live_sales
GROUP BY ALL
