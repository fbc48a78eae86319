WITH stocked AS (
    SELECT platform, product_name, sum(greatest(stock_quantity, 0))::BIGINT AS units_in_stock
    FROM levels
    WHERE event_time < TIMESTAMP '2025-04-28' AND holds_until >= TIMESTAMP '2025-04-28'
    GROUP BY ALL
),
sold AS (
    SELECT platform, product_name, sum(quantity)::BIGINT AS units
    FROM sales
    WHERE quantity > 0 AND event_time >= TIMESTAMP '2025-03-31' AND event_time < TIMESTAMP '2025-04-28'
    GROUP BY ALL
)
SELECT platform, product_name, units_in_stock, coalesce(units, 0) AS units_sold,
       28 * units_in_stock / units AS days_of_cover
FROM stocked
LEFT JOIN sold USING (platform, product_name)
