WITH days AS (
    SELECT platform, timezone('America/Sao_Paulo', timezone('UTC', event_time))::DATE AS sold_on, sum(cents) AS cents
    FROM sales
    WHERE platform IS NOT NULL AND event_time IS NOT NULL AND total IS NOT NULL
    GROUP BY ALL
),
seen_from AS (
    SELECT *, unnest(generate_series(DATE '2025-03-03', DATE '2025-04-27', INTERVAL 1 DAY))::DATE AS sale_date FROM days
)
SELECT platform, sale_date,
       sum(if(sold_on = sale_date, cents, 0)) / 100 AS revenue,
       sum(if(sold_on BETWEEN sale_date - 6 AND sale_date, cents, 0)) / 100 / 7 AS average_7d,
       sum(if(sold_on = sale_date, cents, 0) - if(sold_on = sale_date - 7, cents, 0)) / 100 AS weekly_change,
       sum(if(sold_on BETWEEN date_trunc('month', sale_date) AND sale_date, cents, 0)) / 100 AS month_to_date
FROM seen_from
GROUP BY ALL
