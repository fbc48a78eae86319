SELECT event_type, field.key AS field_name,
       CASE WHEN field.type = 'VARCHAR' THEN 'string' WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(field.type) END AS json_type,
       count(*) AS message_count, min(broker_time) AS first_seen, max(broker_time) AS last_seen,
       field.key IN (
           'event_id', 'timestamp', 'platform', 'event_type', 'product_id', 'product_name', 'category', 'quantity',
           'unit_price', 'total', 'customer_id', 'region', 'payment_method', 'stock_quantity', 'warehouse',
           'session_id', 'device_type', 'referrer'
       ) AS is_declared
FROM messages, LATERAL json_each(body) AS field
GROUP BY ALL
