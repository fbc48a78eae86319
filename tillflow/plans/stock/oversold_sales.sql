WITH compared AS (
    SELECT event_id, event_time, platform, product_name, quantity, (
        SELECT sum(stock_quantity)::BIGINT
        FROM levels
        WHERE levels.platform = sales.platform AND levels.product_name = sales.product_name
          AND levels.event_time <= sales.event_time AND sales.event_time < holds_until
    ) AS known_stock
    FROM sales
    WHERE quantity > 0
)
SELECT * FROM compared WHERE quantity > known_stock
