"""Hilbert curve sharding, so that a filter on any of several columns can skip most files.

Uses only built-in Spark expressions.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.runtime import store, with_global_rank
from tillflow.operators.sequences import Sequences, key_total, running_sum

_INDEX_BITS = 63
_MAX_BITS_PER_DIMENSION = 10


def assign_hilbert_shards(
    df: DataFrame, dimensions: Sequence[str], shards: int, bits: int = 6
) -> DataFrame:
    """Add `curve_index`, a zero-based `shard` and a consecutive, zero-based `slot` within the shard.

    Each column in `dimensions`, of any atomic type, is quantized into `2 ** bits` buckets of roughly equal row count.
    Rows are sorted along the Hilbert curve through the resulting grid and split into contiguous shards whose sizes
    differ by at most one row. A skewed grid cell is therefore spread across several shards and tasks.

    Nulls sort first. Rows within a cell are ordered by a content hash, and duplicate rows get adjacent slots. If there
    are fewer rows than shards, some shards are empty. Existing columns with the three output names are overwritten.
    """
    if shards < 1:
        raise ValueError(f"shards must be at least 1, got {shards}")
    if not (
        1 <= bits <= _MAX_BITS_PER_DIMENSION
        and 1 <= bits * len(dimensions) <= _INDEX_BITS
    ):
        raise ValueError(f"cannot index {len(dimensions)} dimensions of {bits} bits")
    df = store(df)
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    coordinates = (
        _quantize_dimension(df, name, bits).alias(axis)
        for name, axis in zip(dimensions, axes)
    )
    indexed_df = with_hilbert_index(
        df.select(F.struct("*").alias("row"), *coordinates), axes, bits
    )
    tie_break = F.xxhash64(F.col("row").cast("string")).alias("tie_break")
    ranked_df, row_count = with_global_rank(
        indexed_df.select("row", "curve_index", tie_break), ["curve_index", "tie_break"]
    )

    shard = F.expr(f"rank * {shards} div {max(row_count, 1)}L")
    slot = F.expr(f"rank - (shard * {row_count}L + {shards - 1}) div {shards}")
    output_row = (
        F.col("row")
        .withField("curve_index", F.col("curve_index"))
        .withField("shard", F.col("shard").cast("int"))
    )
    return (
        ranked_df.withColumn("shard", shard)
        .select(output_row.withField("slot", slot).alias("row"))
        .select("row.*")
    )


def with_hilbert_index(df: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace the integer coordinate columns `axes`, each below `2 ** bits`, with their Hilbert `curve_index`.

    Uses the algorithm from Skilling, "Programming the Hilbert curve", 2004.
    """
    first_axis = F.col(axes[0])
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for name in axes:
            axis = F.col(name)
            should_invert = _get_bit(axis, level) == 1
            swap_mask = F.when(should_invert, 0).otherwise(
                first_axis.bitwiseXOR(axis).bitwiseAND(low_bits_mask)
            )
            new_first_axis = first_axis.bitwiseXOR(
                F.when(should_invert, low_bits_mask).otherwise(swap_mask)
            )
            df = df.withColumns(
                {name: axis.bitwiseXOR(swap_mask)} | {axes[0]: new_first_axis}
            )

    interleaved_bits = [
        _get_bit(F.col(name), level) for level in range(bits) for name in reversed(axes)
    ]
    gray_code = reduce(
        Column.bitwiseOR,
        (F.shiftleft(bit, position) for position, bit in enumerate(interleaved_bits)),
    )
    df = df.withColumn("curve_index", gray_code).drop(*axes)
    index = F.col("curve_index")
    for step in range((len(interleaved_bits) - 1).bit_length()):
        df = df.withColumn(
            "curve_index", index.bitwiseXOR(F.shiftright(index, 1 << step))
        )
    return df


def compute_shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute per-shard statistics for data skipping: `n_rows` and the `min_` and `max_` of each dimension."""
    min_max_aggs = [
        agg_func(name).alias(f"{prefix}_{name}")
        for name in dimensions
        for prefix, agg_func in (("min", F.min), ("max", F.max))
    ]
    return sharded_df.groupBy("shard").agg(F.count("*").alias("n_rows"), *min_max_aggs)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard. Each file holds a contiguous range of the curve."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _quantize_dimension(df: DataFrame, dimension: str, bits: int) -> Column:
    """Return each row's quantile bucket: the fraction of rows with a smaller value, in steps of `2 ** -bits`.

    Collects one boundary value per bucket to the driver.
    """
    counts_df = store(
        df.groupBy(F.col(dimension).alias("value")).agg(F.count("*").alias("n"))
    )
    cumulative_df = (
        Sequences.of(counts_df, [], ["value"])
        .scan(so_far=running_sum("n"), total=key_total("n"))
        .rows
    )
    buckets = cumulative_df.groupBy(
        F.expr(f"(so_far - n) * {1 << bits} div total").alias("cell")
    )
    boundaries = sorted(buckets.agg(F.min("value")).where("cell > 0").collect())

    def build_binary_search(min_bucket: int, candidates: list) -> Column:
        if not candidates:
            return F.lit(min_bucket)
        mid = len(candidates) // 2
        bucket, boundary = candidates[mid]
        upper = build_binary_search(bucket, candidates[mid + 1 :])
        lower = build_binary_search(min_bucket, candidates[:mid])
        return F.when(F.col(dimension) >= F.lit(boundary), upper).otherwise(lower)

    return build_binary_search(0, boundaries)


def _get_bit(value: Column, position: int) -> Column:
    return F.getbit(value, F.lit(position)).cast("long")
