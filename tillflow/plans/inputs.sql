-- The inputs as all other statements see them: times are UTC, NaN and infinite amounts are null, and `cents` is the
-- total rounded to whole cents by way of its decimal text.
WITH payloads AS (
    SELECT message_id, topic_shard, shard_offset, make_timestamp(epoch_us(broker_time)) AS broker_time, payload,
           CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS body
    FROM (SELECT *, try(decode(payload)) AS text FROM topic_messages)
),
payload_fields AS (
    SELECT *,
           body ->> '$.event_id' AS event_id,
           body ->> '$.timestamp' AS "timestamp",
           body ->> '$.platform' AS platform,
           body ->> '$.event_type' AS event_type,
           body ->> '$.product_id' AS product_id,
           body ->> '$.product_name' AS product_name,
           body ->> '$.category' AS category,
           CASE WHEN json_type(body, '$.quantity') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(body ->> '$.quantity' AS INTEGER) END AS quantity,
           CASE WHEN json_type(body, '$.unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(body ->> '$.unit_price' AS DOUBLE) END AS unit_price,
           CASE WHEN json_type(body, '$.total') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(body ->> '$.total' AS DOUBLE) END AS total,
           body ->> '$.customer_id' AS customer_id,
           body ->> '$.region' AS region,
           body ->> '$.payment_method' AS payment_method,
           CASE WHEN json_type(body, '$.stock_quantity') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(body ->> '$.stock_quantity' AS INTEGER) END AS stock_quantity,
           body ->> '$.warehouse' AS warehouse,
           body ->> '$.session_id' AS session_id,
           body ->> '$.device_type' AS device_type,
           body ->> '$.referrer' AS referrer
    FROM payloads
),
messages AS (
    SELECT * REPLACE (
               if(isfinite(total), total, NULL) AS total,
               if(isfinite(unit_price), unit_price, NULL) AS unit_price
           ),
           (try_cast(total::VARCHAR AS DECIMAL(18, 2))::DECIMAL(24, 2) * 100)::BIGINT AS cents,
           make_timestamp(epoch_us(try_cast(CASE
               WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?') THEN "timestamp" || 'Z'
               WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
               THEN "timestamp"
           END AS TIMESTAMPTZ))) AS event_time
    FROM payload_fields
),
live_sales AS (
    SELECT *, date_trunc('minute', event_time) AS window_start,
           date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
           max(event_time) OVER () - INTERVAL 2 MINUTE AS watermark
    FROM messages
    WHERE event_type = 'sale' AND total IS NOT NULL AND event_time IS NOT NULL
),
closed_minutes AS (
    SELECT platform, window_start, window_end, sum(cents) AS cents
    FROM live_sales
    WHERE window_end <= watermark
    GROUP BY ALL
),
live_alerts AS (
    SELECT broker_time, event_time, "timestamp", platform, 'LOW_STOCK' AS alert_type,
           'Estoque crítico: ' || product_name || ' (' || stock_quantity || ' un)' AS message, event_id
    FROM messages
    WHERE event_type = 'stock_update' AND stock_quantity < 10
    UNION ALL
    SELECT broker_time, event_time, "timestamp", platform, 'HIGH_TICKET',
           'Venda Alta na ' || platform || ': R$ ' || if(
               total < 1e7,
               total::VARCHAR,
               regexp_replace(replace(total::VARCHAR, '.', ''), '^(\d)(\d+?)0*$', '\1.\2') || 'E'
               || floor(log10(total))::INTEGER
           ),
           event_id
    FROM messages
    WHERE event_type = 'sale' AND total > 3000
),
sales AS (
    SELECT * REPLACE (
               make_timestamp(epoch_us(event_time)) AS event_time,
               make_timestamp(epoch_us(received_at)) AS received_at,
               if(isfinite(total), total, NULL) AS total,
               if(isfinite(unit_price), unit_price, NULL) AS unit_price
           ),
           (try_cast(total::VARCHAR AS DECIMAL(18, 2))::DECIMAL(24, 2) * 100)::BIGINT AS cents
    FROM sale_events
),
purchases AS (
    SELECT * FROM sales WHERE customer_id IS NOT NULL AND event_time IS NOT NULL AND total > 0
),
stock AS (
    SELECT * REPLACE (
               make_timestamp(epoch_us(event_time)) AS event_time,
               make_timestamp(epoch_us(received_at)) AS received_at
           )
    FROM stock_events
),
readings AS (
    SELECT * FROM stock
    WHERE platform IS NOT NULL AND product_name IS NOT NULL AND warehouse IS NOT NULL
      AND event_time IS NOT NULL AND stock_quantity IS NOT NULL
),
-- The reading that holds at each instant, and until when it does.
levels AS (
    SELECT *, lead(event_time, 1, 'infinity') OVER (
               PARTITION BY platform, product_name, warehouse ORDER BY event_time
           ) AS holds_until
    FROM (
        SELECT * FROM readings
        QUALIFY row_number() OVER (
            PARTITION BY platform, product_name, warehouse, event_time
            ORDER BY event_id DESC NULLS LAST, stock_quantity DESC
        ) = 1
    )
),
page_views AS (
    SELECT * REPLACE (
               make_timestamp(epoch_us(event_time)) AS event_time,
               make_timestamp(epoch_us(received_at)) AS received_at
           )
    FROM view_events
),
history AS (
    SELECT *, 'sale' AS event_type FROM sales
    UNION ALL BY NAME SELECT *, 'stock_update' AS event_type FROM stock
    UNION ALL BY NAME SELECT *, 'product_view' AS event_type FROM page_views
)
