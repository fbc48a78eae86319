WITH versions AS (
    SELECT *
    FROM (SELECT *, 0 AS version FROM readings WHERE received_at < TIMESTAMP '2025-04-21' UNION ALL SELECT *,
          1 FROM readings)
    QUALIFY row_number() OVER (
        PARTITION BY version, platform, product_name, warehouse
        ORDER BY event_time DESC, event_id DESC NULLS LAST, stock_quantity DESC
    ) = 1
)
SELECT platform, product_name, warehouse, if(earlier.version IS NULL, 'insert', 'update') AS change_type,
       earlier.stock_quantity AS old_quantity, later.stock_quantity AS new_quantity,
       earlier.event_time AS old_updated_at, later.event_time AS new_updated_at
FROM (SELECT * FROM versions WHERE version = 1) AS later
LEFT JOIN (SELECT * FROM versions WHERE version = 0) AS earlier USING (platform, product_name, warehouse)
WHERE old_quantity IS DISTINCT FROM new_quantity OR old_updated_at IS DISTINCT FROM new_updated_at
