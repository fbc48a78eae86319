WITH calendar AS (
    SELECT unnest(generate_series(DATE '2025-03-03', DATE '2025-04-27', INTERVAL 1 DAY))::DATE AS snapshot_date
)
SELECT snapshot_date, platform, product_name, warehouse, stock_quantity,
       (snapshot_date - event_time::DATE)::INTEGER AS days_since_reading
FROM calendar
JOIN levels ON event_time::DATE <= snapshot_date AND snapshot_date < holds_until::DATE
