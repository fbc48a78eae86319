SELECT platform, timezone('America/Sao_Paulo', timezone('UTC', window_start))::DATE AS sale_date,
       sum(cents) / 100 AS total_revenue
FROM closed_minutes
GROUP BY ALL
