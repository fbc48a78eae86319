WITH customers AS (
    SELECT customer_id,
           ((SELECT max(event_time)::DATE FROM purchases) - max(event_time)::DATE)::INTEGER AS recency_days,
           count(*) AS frequency, sum(cents) / 100 AS monetary
    FROM purchases
    GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM customers
