"""Bin-packs pieces into training sequences using dominance reduction followed by best-fit decreasing.

The reduction follows Martello and Toth, "Lower bounds and reduction procedures for the bin packing problem", 1990.
Pieces of equal length are interchangeable, so both steps operate on a histogram of piece lengths. The packing plan
covers the whole corpus, but its size and the cost of computing it depend only on the sequence length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.runtime import ship_library, store, with_global_rank


class SequenceLayout(NamedTuple):
    """The ordered piece `lengths` of a sequence, and the number of sequences (`copies`) that use this layout."""

    lengths: tuple[int, ...]
    copies: int


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset` so that no sequence exceeds `capacity` tokens.

    `pieces` must have `doc_id`, `piece` and `length`, as produced by `tokenize_into_pieces`. A length that is null,
    below 1 or above `capacity` raises ValueError. Pieces of equal length are assigned in `doc_id` and `piece` order,
    nulls first, and duplicate rows are placed individually. Empty input produces empty output. Other columns are
    preserved, but existing `sequence_id` and `offset` columns are overwritten.
    """
    pieces = store(pieces.select(F.struct("*").alias("row")))
    length = F.col("row.length")
    length_counts = dict(
        pieces.groupBy(F.when(length.between(1, capacity), length)).count().collect()
    )
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length between 1 and {capacity}"
        )
    fixed_layouts, remaining_counts = reduce_by_dominance(
        np.array([length_counts.get(size, 0) for size in range(capacity + 1)])
    )
    placement = _lookup_placement(
        pieces.sparkSession, fixed_layouts + pack_best_fit_decreasing(remaining_counts)
    )

    ranked, _ = with_global_rank(pieces, ["row.length", "row.doc_id", "row.piece"])
    packed_row = (
        F.col("row")
        .withField("sequence_id", F.col("place.sequence"))
        .withField("offset", F.col("place.offset"))
    )
    return (
        ranked.withColumn("place", placement)
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`, with its concatenated `ids` and its pieces' ordered `doc_ids` and `lengths`."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def reduce_by_dominance(counts: np.ndarray) -> tuple[list[SequenceLayout], np.ndarray]:
    """Return layouts guaranteed to be part of some optimal packing, and the counts of the remaining pieces.

    `counts[n]` is the number of pieces of length `n`, up to the capacity. Removing pieces only eliminates
    alternatives, so each dominant set is applied as often as the counts allow, which may make other sets dominant.
    """
    counts = counts.copy()
    layouts = []
    prev_num_layouts = -1
    while prev_num_layouts < len(layouts):
        prev_num_layouts = len(layouts)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length] and (lengths := _find_dominant_set(counts, length)):
                unique_lengths, required_counts = np.unique(lengths, return_counts=True)
                copies = int((counts[unique_lengths] // required_counts).min())
                counts[unique_lengths] -= required_counts * copies
                layouts.append(SequenceLayout(lengths, copies))
    return layouts, counts


def pack_best_fit_decreasing(counts: np.ndarray) -> list[SequenceLayout]:
    """Place each piece, longest first, in the fullest sequence it fits. Identical sequences are updated in bulk."""
    capacity = len(counts) - 1
    bins_by_free_space = [(capacity, SequenceLayout((), int(counts.sum())))]
    for length in np.flatnonzero(counts)[::-1].tolist():
        num_unplaced = int(counts[length])
        while num_unplaced:
            free_space, (lengths, copies) = bins_by_free_space.pop(
                bisect_left(bins_by_free_space, (length,))
            )
            # Once a sequence receives a piece, it remains the best fit for that length until it runs out of space.
            pieces_per_bin = min(free_space // length, num_unplaced)
            num_filled = min(copies, num_unplaced // pieces_per_bin)
            insort(
                bins_by_free_space,
                (
                    free_space - pieces_per_bin * length,
                    SequenceLayout(lengths + (length,) * pieces_per_bin, num_filled),
                ),
            )
            if num_filled < copies:
                insort(
                    bins_by_free_space,
                    (free_space, SequenceLayout(lengths, copies - num_filled)),
                )
            num_unplaced -= pieces_per_bin * num_filled
    return [layout for _, layout in bins_by_free_space if layout.lengths]


def _find_dominant_set(counts: np.ndarray, length: int) -> tuple[int, ...] | None:
    """Return a dominant set of at most three lengths, starting with `length`, or None if none is found.

    A set is dominant if the pieces of any other feasible set containing that piece would fit into its slots.
    """
    free_space = len(counts) - 1 - length
    other_counts = counts[: free_space + 1] - (np.arange(free_space + 1) == length)
    candidates = np.repeat(np.arange(free_space + 1), np.minimum(other_counts, 3))
    if not len(candidates):
        return (length,)
    longest = int(candidates[-1])
    rest = candidates[:-1]
    if longest == free_space or not len(rest):
        return length, longest
    if len(candidates) >= 3 and candidates[:3].sum() <= free_space:
        return None

    # At most two more pieces fit, so the only alternatives are single pieces and pairs.
    second_candidates = rest[rest <= free_space - longest]
    if len(second_candidates):
        second = int(second_candidates[-1])
        longer_candidates = candidates[candidates > second]
        return (
            (length, longest, second)
            if len(longer_candidates) < 2 or longer_candidates[:2].sum() > free_space
            else None
        )
    pair_indices = (
        np.minimum(
            np.searchsorted(rest, free_space - rest, "right"), np.arange(len(rest))
        )
        - 1
    )
    pair_sums = (rest + rest[pair_indices])[pair_indices >= 0]
    return (length, longest) if pair_sums.max(initial=0) <= longest else None


def _lookup_placement(spark: SparkSession, layouts: list[SequenceLayout]) -> Column:
    """Return a column mapping each piece's `rank`, ordered by length, to its `sequence` and `offset`."""
    ship_library(spark)
    _, sequences, offsets, copies = (
        np.array(sorted(_iter_placement_runs(layouts)), np.int64).reshape(-1, 4).T
    )
    plan = spark.sparkContext.broadcast(
        (np.cumsum(copies) - copies, sequences, offsets)
    )

    @F.arrow_udf("sequence bigint, offset bigint")
    def get_placement(rank: pa.Array) -> pa.Array:
        first_ranks, first_sequences, run_offsets = plan.value
        ranks = rank.to_numpy()
        run_indices = np.searchsorted(first_ranks, ranks, "right") - 1
        columns = (
            first_sequences[run_indices] + ranks - first_ranks[run_indices],
            run_offsets[run_indices],
        )
        return pa.StructArray.from_arrays(columns, ["sequence", "offset"])

    return get_placement("rank")


def _iter_placement_runs(
    layouts: list[SequenceLayout],
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (length, first sequence id, offset, count) for each run of same-offset slots in consecutive sequences."""
    sequence_id = 0
    for lengths, copies in layouts:
        offset = 0
        for length in lengths:
            yield length, sequence_id, offset, copies
            offset += length
        sequence_id += copies
