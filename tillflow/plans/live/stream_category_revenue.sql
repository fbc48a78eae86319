SELECT listed.category, date_trunc('hour', event_time) AS hour_start, sum(cents) / 100 AS total_revenue,
       count(*) AS sale_count, count(*) - count(listed.product_name) AS unlisted_count
FROM live_sales
LEFT JOIN product_catalog AS listed ON listed.product_name = live_sales.product_name
GROUP BY ALL
