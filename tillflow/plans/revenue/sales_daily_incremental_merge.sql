SELECT platform, timezone('America/Sao_Paulo', timezone('UTC', event_time))::DATE AS sale_date,
       sum(cents) / 100 AS total_revenue, count(*) AS sale_count,
       max(CASE
           WHEN received_at < TIMESTAMP '2025-04-07' THEN 1
           WHEN received_at < TIMESTAMP '2025-04-14' THEN 2
           WHEN received_at < TIMESTAMP '2025-04-21' THEN 3
           ELSE 4
       END) AS last_load
FROM sales
WHERE event_time IS NOT NULL AND total IS NOT NULL
GROUP BY ALL
