WITH recomputed AS (
    SELECT *, round(unit_price::VARCHAR::DECIMAL(28, 17) * quantity * 100)::BIGINT AS line_cents FROM sales
)
SELECT event_id, platform, quantity, unit_price, total, line_cents / 100 AS line_total,
       (cents - line_cents) / 100 AS difference,
       CASE
           WHEN line_cents IS NULL THEN 'not_computable'
           WHEN total IS NULL THEN 'missing_total'
           WHEN cents <> line_cents THEN 'mismatch'
       END AS finding
FROM recomputed
WHERE finding IS NOT NULL
