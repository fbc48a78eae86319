"""Filter, union and diff helpers shared by the other operators."""

import math
import operator
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.money import exceeds, finite

CHANGE_COLUMN = "change"

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_INDEX_BITS = 33


def drop_missing(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null or non-finite double in any of `columns`. Unlike `dropna`, this pushes down to the scan."""
    dtypes = dict(df.dtypes)
    predicates = (
        (
            exceeds(name, -math.inf)
            if dtypes[name] == "double"
            else F.col(name).isNotNull()
        )
        for name in columns
    )
    return df.where(reduce(operator.and_, predicates))


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in all double columns."""
    finite_columns = {
        name: finite(name) for name, data_type in df.dtypes if data_type == "double"
    }
    return df.withColumns(finite_columns) if finite_columns else df


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def assign_consecutive_ids(
    df: DataFrame, order_column: str, start_id: int = 0
) -> tuple[Column, int]:
    """Return a column of consecutive IDs from `start_id`, ordered by `order_column`, and the next available ID.

    `order_column` must be a stored or cached `monotonically_increasing_id`. Only partition row counts are collected.
    """
    partition_id = F.shiftright(order_column, _ROW_INDEX_BITS).cast("int")
    row_counts = dict(df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (
                row_counts.get(index, 0)
                for index in range(max(row_counts, default=0) + 1)
            ),
            initial=start_id,
        )
    )
    return (
        F.lit(np.array(offsets, np.int64))[partition_id]
        + F.col(order_column) % (1 << _ROW_INDEX_BITS),
        offsets[-1],
    )


def deduplicate_events(
    events: DataFrame, agg_func: Callable[[Column], Column], columns: Sequence[str]
) -> DataFrame:
    """Return one row per `event_id` with its `columns`, using `agg_func` to select the minimum or maximum by them.

    Events with a null ID cannot be deduplicated and are all kept.
    """
    deduplicated = (
        drop_missing(events, "event_id")
        .groupBy("event_id")
        .agg(agg_func(F.struct(*columns)).alias("copy"))
    )
    return union_by_name(
        deduplicated.select("event_id", "copy.*"),
        events.where(F.isnull("event_id")).select("event_id", *columns),
    )


def diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the diff from `old` to `new`, with a positive `change` for added rows and a negative one for removed."""
    return net_changes(
        union_by_name(
            new.withColumn(CHANGE_COLUMN, F.lit(1)),
            old.withColumn(CHANGE_COLUMN, F.lit(-1)),
        )
    )


def net_changes(changes: DataFrame) -> DataFrame:
    """Sum `change` across otherwise identical rows and drop those that net to zero."""
    by_row = changes.groupBy(
        *(name for name in changes.columns if name != CHANGE_COLUMN)
    )
    return by_row.agg(F.sum(CHANGE_COLUMN).alias(CHANGE_COLUMN)).where(
        F.col(CHANGE_COLUMN) != 0
    )


def semi_join(left: DataFrame, right: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return rows of `left` that have a match in `right`, using null-safe equality on `join_keys`."""
    return _null_safe_join(left, right, join_keys, "semi")


def anti_join(left: DataFrame, right: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return rows of `left` that have no match in `right`, using null-safe equality on `join_keys`."""
    return _null_safe_join(left, right, join_keys, "anti")


def _null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    # Deduplication reduces each hot key in `right` to one row. Building the struct afterwards forces a separate shuffle
    # on that side, which adaptive query execution needs in order to split skewed partitions of `left`.
    distinct_keys = (
        right.select(*join_keys)
        .distinct()
        .select(F.struct(*join_keys).alias("_present"))
    )
    return left.join(distinct_keys, F.struct(*join_keys) == F.col("_present"), how)
