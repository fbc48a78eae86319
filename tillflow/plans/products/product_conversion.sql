WITH steps AS (
    SELECT *, event_type = 'sale' AS is_sale,
           min(event_time) FILTER (event_type = 'product_view') OVER (
               PARTITION BY platform, product_name, customer_id
           ) AS first_view
    FROM history
    WHERE platform IS NOT NULL AND product_name IS NOT NULL AND event_time IS NOT NULL
      AND (event_type = 'product_view' OR total > 0)
),
funnel AS (
    SELECT platform, product_name, count(*) FILTER (NOT is_sale) AS view_count, count(*) FILTER (is_sale) AS sale_count,
           count(DISTINCT customer_id) FILTER (NOT is_sale) AS viewers,
           count(DISTINCT customer_id) FILTER (is_sale) AS buyers,
           count(DISTINCT customer_id) FILTER (is_sale AND event_time >= first_view) AS converted_viewers
    FROM steps
    GROUP BY ALL
)
SELECT *, converted_viewers / nullif(viewers, 0) AS conversion_rate FROM funnel
