"""Spark state store helpers. A job's state settings are fixed on first start for the lifetime of its checkpoint."""

import json
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillflow.session import SHUFFLE_PARTITIONS

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_MIN_PARTITIONS = 8
_MAX_PARTITIONS = 128


def small_state_config(spark: SparkSession) -> dict[str, str]:
    """Return config overrides for state that does not grow with traffic, such as open windows per platform.

    Shuffle partitions are capped because every state partition writes a file in every micro-batch, so a shuffle sized
    for the full dataset would waste time on empty partitions. Reading and decoding run before the shuffle and keep
    their full parallelism.
    """
    partition_cap = min(
        max(spark.sparkContext.defaultParallelism, _MIN_PARTITIONS), _MAX_PARTITIONS
    )
    return (
        {SHUFFLE_PARTITIONS: str(partition_cap)}
        if int(spark.conf.get(SHUFFLE_PARTITIONS)) > partition_cap
        else {}
    )


def large_state_config(spark: SparkSession) -> dict[str, str]:
    """Return RocksDB config for state that can exceed executor memory, unless the session already sets a provider."""
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
        return {}
    return {
        _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }


def max_over_previous_batches(
    stream: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Return the maximum `value` over all previous micro-batches for each key in the current micro-batch.

    The output contains the key columns and the maximum as `before`. Keys seen for the first time produce no row.

    `value` must be a struct of non-null integer, boolean or string fields. The state holds one value per key, and each
    micro-batch accesses only the keys it contains. Rows are pre-aggregated map-side, so hot keys shuffle few rows.
    """
    key_value_df = stream.select(F.struct(*keys).alias("key"), value.alias("value"))
    encoded_schema = "key string, value string"

    def parse_sort_key(value_json: str) -> list:
        return list(json.loads(value_json).values())

    def compute_partial_max(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["key"].to_pylist(), batch["value"].to_pylist())
            max_by_key = dict(sorted(rows, key=lambda row: parse_sort_key(row[1])))
            yield pa.record_batch(
                {"key": list(max_by_key), "value": list(max_by_key.values())}
            )

    def update_state(
        key: tuple[str], pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous_max = list(state.get) if state.exists else []
        state.update(
            (
                max(
                    [
                        *previous_max,
                        *(max(pdf["value"], key=parse_sort_key) for pdf in pdfs),
                    ],
                    key=parse_sort_key,
                ),
            )
        )
        if previous_max:
            yield pd.DataFrame({"key": key, "value": previous_max})

    partial_max_df = key_value_df.select(
        *(F.to_json(name).alias(name) for name in key_value_df.columns)
    ).mapInArrow(compute_partial_max, encoded_schema)
    grouped = partial_max_df.groupBy("key")
    previous_max_df = grouped.applyInPandasWithState(
        update_state,
        encoded_schema,
        "value string",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    decoded_df = previous_max_df.select(
        *(
            F.from_json(field.name, field.dataType).alias(field.name)
            for field in key_value_df.schema
        )
    )
    return decoded_df.select("key.*", F.col("value").alias("before"))
