"""Running totals, lag/lead and as-of lookups that stay parallel under data skew.

A window over `partitionBy(key)` sends all rows of a key to one task. This module range-partitions each hot key (one
with more than a task's share of the rows) into slices. Each slice is evaluated independently, then combined with
the contribution of the key's other slices, taken from a small table with one row per slice.

Sampling only determines the split points. All rows are processed, and results are exact for any choice of splits.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillflow.functions.columns import ColumnOrName, as_column
from tillflow.functions.times import WIRE_TIME_OPTIONS
from tillflow.session import get_shuffle_partitions

_SAMPLED_ROWS_PER_TASK = 200
_SLICES_PER_TASK = 4
_MIN_TASKS = 4
_SLICE_COLUMN = "_slice"

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

_WindowFunction = Callable[[str, WindowSpec], Column]


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into the steps needed to evaluate it per slice."""

    value: ColumnOrName
    within_slice: _WindowFunction
    summarize: Callable[[str, Column], Column]
    """Aggregates a slice's values, given their sort keys, into the summary used by other slices."""
    across_slices: _WindowFunction
    combine: Callable[[Column, Column], Column]
    """Combines a row's within-slice result with the carry-over from other slices."""


def running_sum(value: ColumnOrName) -> SlicedWindowFunction:
    """Compute the cumulative sum through the current row, treating nulls as 0."""
    return SlicedWindowFunction(
        value,
        _over_frame(_null_safe_sum, _CUMULATIVE_FRAME),
        lambda name, _: F.sum(name),
        _over_frame(_null_safe_sum, _PRECEDING_FRAME),
        _add_carry,
    )


def key_total(value: ColumnOrName) -> SlicedWindowFunction:
    """Compute the sum over all rows with the same partition key."""
    partition_sum = _over_frame(_null_safe_sum, _UNBOUNDED_FRAME)
    return SlicedWindowFunction(
        value,
        partition_sum,
        lambda name, _: F.sum(name),
        partition_sum,
        lambda own, carry: F.coalesce(carry, own),
    )


def earlier_max(value: ColumnOrName) -> SlicedWindowFunction:
    """Compute the maximum over all preceding rows."""
    preceding_max = _over_frame(F.max, _PRECEDING_FRAME)
    return SlicedWindowFunction(
        value, preceding_max, lambda name, _: F.max(name), preceding_max, F.greatest
    )


def latest(value: ColumnOrName) -> SlicedWindowFunction:
    """Get the last non-null value at or before the current row (an as-of lookup)."""
    return SlicedWindowFunction(
        value,
        _over_frame(_last_non_null, _CUMULATIVE_FRAME),
        _at(F.max_by),
        _over_frame(_last_non_null, _PRECEDING_FRAME),
        F.coalesce,
    )


def previous(value: ColumnOrName) -> SlicedWindowFunction:
    """Get the last non-null value before the current row."""
    previous_non_null = _over_frame(_last_non_null, _PRECEDING_FRAME)
    return SlicedWindowFunction(
        value, previous_non_null, _at(F.max_by), previous_non_null, F.coalesce
    )


def following(value: ColumnOrName) -> SlicedWindowFunction:
    """Get the first non-null value after the current row."""
    return SlicedWindowFunction(
        value, _next_non_null, _at(F.min_by), _next_non_null, F.coalesce
    )


@dataclass(frozen=True)
class Sequences:
    """Rows partitioned by key in ascending order, nulls first. Create instances with `Sequences.of`."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _is_hot: Column | None = None
    _has_hot_position: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Sequences:
        """Detect hot keys in `df` and split them into slices. If `partition_by` is empty, all rows form one partition.

        This eagerly reads the partition and order columns, so materialize `df` first if it is expensive to compute.
        """
        key_hash = F.xxhash64(F.lit(0), *partition_by)
        sort_keys = df.select(key_hash.alias("_key"), *order_by)
        split_points = _find_split_points(sort_keys)
        if not split_points:
            return cls(df, partition_by, order_by)
        is_hot = key_hash.isin(sorted({key for key, _ in split_points}))
        distinct_splits = sorted({sort_key for _, sort_key in split_points})
        split_array = F.from_json(
            F.lit(f"[{','.join(distinct_splits)}]"),
            ArrayType(sort_keys.schema),
            WIRE_TIME_OPTIONS,
        )
        sort_key = F.when(is_hot, F.struct(key_hash.alias("_key"), *order_by))
        sliced = _with_slice(
            df, sort_key, F.sort_array(split_array), len(distinct_splits)
        )
        return cls(
            sliced,
            partition_by,
            order_by,
            is_hot,
            len(distinct_splits) < len(split_points),
        )

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_SLICE_COLUMN)

    def where(self, condition: Column) -> Sequences:
        return replace(self, _rows=self._rows.where(condition))

    def merge_ties(self, **aggregates: Column) -> Sequences:
        """Aggregate rows with the same partition key and sort key into a single row.

        This usually shares one shuffle with all later scans. However, rows with the same sort key cannot be split
        across slices, so if a single sort key is hot, rows are partially aggregated before the shuffle.
        """
        df = (
            self._rows
            if self._has_hot_position
            else self._rows.repartition(*self._slice_keys or self._order)
        )
        group_keys = [*self._slice_keys, *self._order]
        if not aggregates:
            return replace(self, _rows=df.select(*group_keys).distinct())
        return replace(
            self,
            _rows=df.groupBy(*group_keys).agg(
                *(expr.alias(name) for name, expr in aggregates.items())
            ),
        )

    def scan(self, **window_funcs: SlicedWindowFunction) -> Sequences:
        """Add a column for each window function. Sort keys must be unique per partition key; see `merge_ties`."""
        df = self._rows.withColumns(
            {name: as_column(func.value) for name, func in window_funcs.items()}
        )
        window = Window.partitionBy(*self._slice_keys).orderBy(*self._order)
        slice_results = df.withColumns(
            {
                name: func.within_slice(name, window)
                for name, func in window_funcs.items()
            }
        )
        if self._is_hot is None:
            return replace(self, _rows=slice_results)
        # Safe to broadcast: there are only a few slices per shuffle partition, regardless of data size.
        carry = F.broadcast(self._carry_over(df, window_funcs))
        joined = slice_results.join(
            carry, F.struct(*self._slice_keys) == F.col("_slice_key"), "left"
        )
        combined_columns = {
            name: func.combine(F.col(name), F.col(f"_carried.{name}"))
            for name, func in window_funcs.items()
        }
        return replace(
            self,
            _rows=joined.withColumns(combined_columns).drop("_slice_key", "_carried"),
        )

    @property
    def _slice_keys(self) -> Sequence[str]:
        return self._keys if self._is_hot is None else [*self._keys, _SLICE_COLUMN]

    def _carry_over(
        self, df: DataFrame, window_funcs: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        sort_key = F.struct(*self._order)
        summaries = [
            func.summarize(name, sort_key).alias(name)
            for name, func in window_funcs.items()
        ]
        slices = (
            df.where(self._is_hot).groupBy(*self._keys, _SLICE_COLUMN).agg(*summaries)
        )
        window = Window.partitionBy(*self._keys).orderBy(_SLICE_COLUMN)
        carry_columns = [
            func.across_slices(name, window).alias(name)
            for name, func in window_funcs.items()
        ]
        return slices.select(
            F.struct(*self._keys, _SLICE_COLUMN).alias("_slice_key"),
            F.struct(*carry_columns).alias("_carried"),
        )


def _find_split_points(sort_keys: DataFrame) -> list[tuple[int, str]]:
    """Return split points for hot keys as (key hash, JSON sort key) pairs, at most a few per shuffle partition."""
    num_tasks = max(get_shuffle_partitions(sort_keys.sparkSession), _MIN_TASKS)
    row_count = sort_keys.count()
    if not row_count:
        return []
    sample_size = min(row_count, num_tasks * _SAMPLED_ROWS_PER_TASK)
    samples_per_task = max(sample_size // num_tasks, _SLICES_PER_TASK)
    window = Window.partitionBy("_key").orderBy(*sort_keys.columns[1:])
    ranked_sample = sort_keys.sample(sample_size / row_count, seed=0).select(
        "_key",
        F.to_json(F.struct("*"), WIRE_TIME_OPTIONS).alias("cut"),
        F.row_number().over(window).alias("place"),
        F.count("*").over(window.rowsBetween(*_UNBOUNDED_FRAME)).alias("key_rows"),
    )
    is_split_point = (F.col("key_rows") > samples_per_task) & (
        F.col("place") % (samples_per_task // _SLICES_PER_TASK) == 0
    )
    return ranked_sample.where(is_split_point).select("_key", "cut").collect()


def _with_slice(
    df: DataFrame, sort_key: Column, split_points: Column, split_count: int
) -> DataFrame:
    """Add the slice index (the count of sorted split points <= `sort_key`) by binary search, one column per step."""
    df = df.withColumns({"_position": sort_key, _SLICE_COLUMN: F.lit(0)})
    for bit in reversed(range(split_count.bit_length())):
        candidate_index = F.col(_SLICE_COLUMN) + (1 << bit)
        is_at_or_after_split = F.col("_position") >= F.try_element_at(
            split_points, candidate_index
        )
        df = df.withColumn(
            _SLICE_COLUMN,
            F.when(is_at_or_after_split, candidate_index).otherwise(
                F.col(_SLICE_COLUMN)
            ),
        )
    return df.drop("_position")


def _over_frame(
    agg_func: Callable[[str], Column], frame: tuple[int, int]
) -> _WindowFunction:
    return lambda name, in_order: agg_func(name).over(in_order.rowsBetween(*frame))


def _at(agg_func: Callable[[str, Column], Column]) -> Callable[[str, Column], Column]:
    return lambda name, sort_key: agg_func(
        name, F.when(F.col(name).isNotNull(), sort_key)
    )


def _null_safe_sum(name: str) -> Column:
    return F.sum(F.coalesce(name, F.lit(0)))


def _add_carry(own: Column, carry: Column) -> Column:
    return own + F.coalesce(carry, F.lit(0))


def _last_non_null(name: str) -> Column:
    return F.last(name, ignorenulls=True)


def _next_non_null(name: str, in_order: WindowSpec) -> Column:
    return F.expr(f"lead(`{name}`) IGNORE NULLS").over(in_order)
