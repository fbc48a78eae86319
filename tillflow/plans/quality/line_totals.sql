SELECT event_id, quantity, unit_price,
       round(unit_price::VARCHAR::DECIMAL(28, 17) * quantity * 100)::BIGINT / 100 AS line_total
FROM sales
