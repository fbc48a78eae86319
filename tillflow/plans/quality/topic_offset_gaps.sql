WITH offsets AS (
    SELECT topic_shard, shard_offset, min(broker_time) AS resumed_at FROM payloads GROUP BY ALL
),
neighbours AS (
    SELECT *, lag(shard_offset) OVER (PARTITION BY topic_shard ORDER BY shard_offset) + 1 AS first_missing FROM offsets
)
SELECT topic_shard, first_missing, shard_offset - 1 AS last_missing, shard_offset - first_missing AS missing_count,
       resumed_at
FROM neighbours
WHERE first_missing < shard_offset
