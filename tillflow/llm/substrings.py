"""Finds and removes passages duplicated from an earlier document, using a prefix-partitioned suffix tree over words.

The full tree is never materialized. Prefixes shared by too many suffixes are extended until each subtree fits in
memory, and subtrees are built independently as sorted leaves with their branching depths (Mansour, Allam,
Skiadopoulos and Kalnis, "ERA: efficient serial and parallel suffix tree construction for very long strings", 2011).

Three optimizations keep the shuffle small:

- The tree is truncated at the minimum repeat length. Longer repeats are chains of max-depth nodes along suffix links.
- Edges are labeled with fingerprints taken at a few increasing depths, instead of words. The deepest has 64 bits.
- A suffix is inserted only if another document shares its minimizer, which holds for every cross-document repeat.
"""

import math
from collections.abc import Iterator
from itertools import count, pairwise, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.runtime import (
    document_key,
    iter_batch_slices,
    store,
    make_text_udf,
    to_utf8_bytes,
)
from tillflow.llm.words import (
    compute_offsets,
    reduce_sliding_windows,
    hash_ngrams,
    hash_words,
)
from tillflow.session import get_shuffle_partitions

MIN_WORDS = 50
GROUP_SUFFIXES = 250_000

_DOCUMENT_KEY_COLUMNS = ["doc_id", "variant"]
_PREFIXES_PER_GROUP = 4
_SAMPLES_PER_PREFIX = 30


def find_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, group_suffixes: int = GROUP_SUFFIXES
) -> DataFrame:
    """Return the maximal repeats as `doc_id`, `start` and `length` (in words), `source_id` and `source_start`.

    A repeat is a maximal span whose windows of `min_words` words all first occur, consecutively, at the source position
    in a document with a smaller id. Adjacent repeats from different sources may overlap. Words are split on ASCII
    whitespace and compared without normalization. A task holds about `group_suffixes` suffixes in memory at a time.

    Null text is treated as empty. Documents with a null id are never matched, and documents that share an id are not
    matched against each other. Duplicate rows count once. Other columns are ignored.
    """
    return _find_repeats(_with_document_key(docs), min_words, group_suffixes).drop(
        "variant"
    )


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, group_suffixes: int = GROUP_SUFFIXES
) -> DataFrame:
    """Remove the passages found by `find_repeated_passages`, returning `doc_id`, `n_words`, `n_removed` and `text`.

    Repeats are detected on the original input, not on the text left after removal. The remaining words are joined with
    single spaces. Null text becomes empty, duplicate rows are preserved, and empty input produces empty output.
    """
    keyed_df = _with_document_key(docs)
    repeats_df = _find_repeats(keyed_df, min_words, group_suffixes)
    spans_df = store(
        _group_spans_by_document(
            repeats_df.withColumn("stop", F.col("start") + F.col("length"))
        )
    )
    joined_df = keyed_df.join(spans_df, _DOCUMENT_KEY_COLUMNS, "left").select(
        "doc_id", "text", "spans"
    )
    return joined_df.mapInArrow(
        _remove_spans, "doc_id bigint, n_words bigint, n_removed bigint, text string"
    )


def _with_document_key(docs: DataFrame) -> DataFrame:
    keyed_df = docs.select(
        document_key().alias("key"), to_utf8_bytes("text").alias("text")
    )
    return keyed_df.select(
        F.col("key.doc_id").cast("long").alias("doc_id"), "key.variant", "text"
    )


def _find_repeats(docs: DataFrame, min_words: int, group_suffixes: int) -> DataFrame:
    if min_words < 1 or group_suffixes < 1:
        raise ValueError(
            f"min_words and group_suffixes must be at least 1, got {min_words} and {group_suffixes}"
        )
    passages_df = _find_candidate_passages(
        docs.where(F.col("doc_id").isNotNull()), min_words
    )
    num_suffixes = (
        passages_df.agg(F.sum(F.col("n_words") - min_words + 1)).first()[0] or 0
    )
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    num_groups = num_partitions * max(
        math.ceil(num_suffixes / group_suffixes / num_partitions), 1
    )

    depths = [
        *takewhile(
            lambda depth: depth < min_words, (3**exponent for exponent in count())
        ),
        min_words,
    ]
    suffixes_df = _build_suffixes(passages_df, depths)
    skewed_df = _find_skewed_prefixes(
        suffixes_df,
        depths,
        most=max(num_suffixes // (num_groups * _PREFIXES_PER_GROUP), 1),
    )
    leaves_df = _deep_leaves(
        _partition_by_prefix(suffixes_df, skewed_df, depths, num_groups), depths
    )

    # A suffix link points to the next word, so a repeat continues while a leaf and its source both advance by one.
    alignment_keys = [*_DOCUMENT_KEY_COLUMNS, "source_id", "shift"]
    aligned_df = leaves_df.withColumn("shift", F.col("source_start") - F.col("start"))
    chain_id = F.col("start") - F.row_number().over(
        Window.partitionBy(*alignment_keys).orderBy("start")
    )
    length = (F.count("*") + min_words - 1).cast("int").alias("length")
    chains_df = (
        aligned_df.withColumn("chain", chain_id)
        .groupBy(*alignment_keys, "chain")
        .agg(F.min("start").alias("start"), length)
    )
    return chains_df.selectExpr(
        *_DOCUMENT_KEY_COLUMNS,
        "start",
        "length",
        "source_id",
        "start + shift AS source_start",
    )


def _find_candidate_passages(docs: DataFrame, min_words: int) -> DataFrame:
    """Return the passages in which every window of `min_words` words shares its minimizer with another document."""
    return_type = "array<struct<minimiser: bigint, start: int, stop: int>>"
    minimizers_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: _compute_minimisers(texts, min_words),
        return_type,
    )
    minimizers_df = store(
        docs.select(*_DOCUMENT_KEY_COLUMNS, F.inline(minimizers_udf("text")))
    )
    flagged_df = minimizers_df.groupBy("minimiser").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
    )
    shared_df = store(flagged_df.where("is_shared").select("minimiser"))
    spans_df = store(
        _group_spans_by_document(
            minimizers_df.join(shared_df, "minimiser", "left_semi")
        )
    )

    row_number = F.row_number().over(
        Window.partitionBy(*_DOCUMENT_KEY_COLUMNS).orderBy("doc_id")
    )
    joined_df = (
        docs.withColumn("copy", row_number)
        .where("copy = 1")
        .drop("copy")
        .join(spans_df, _DOCUMENT_KEY_COLUMNS)
    )
    return store(
        joined_df.mapInArrow(
            _extract_passages,
            "doc_id bigint, variant bigint, start int, n_words int, text binary",
        )
    )


def _build_suffixes(passages_df: DataFrame, depths: list[int]) -> DataFrame:
    """Return one row per suffix of at least `depths[-1]` words, labeled with its prefix fingerprint at each depth."""

    def label_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            words = [text.split() for text in batch["text"].to_pylist()]
            hashes, offsets = hash_words(words), compute_offsets(words)
            row_indices = np.repeat(np.arange(len(words)), np.diff(offsets))
            positions = np.flatnonzero(
                np.arange(len(hashes)) + depths[-1] <= offsets[row_indices + 1]
            )
            row_indices = row_indices[positions]
            starts = (
                batch["start"].to_numpy()[row_indices]
                + positions
                - offsets[row_indices]
            ).astype(np.int32)
            inner_labels = [
                hash_ngrams(hashes, depth)[positions].astype(np.int32)
                for depth in depths[:-1]
            ]
            deepest_label = hash_ngrams(hashes, depths[-1])[positions].view(np.int64)
            columns = [
                *batch.select(_DOCUMENT_KEY_COLUMNS).take(row_indices).columns,
                starts,
                *inner_labels,
                deepest_label,
            ]
            yield pa.record_batch(
                columns,
                [*_DOCUMENT_KEY_COLUMNS, "start", *map(_label_column_name, depths)],
            )

    inner_fields = "".join(
        f"{_label_column_name(depth)} int, " for depth in depths[:-1]
    )
    return passages_df.mapInArrow(
        label_suffixes,
        f"doc_id bigint, variant bigint, start int, {inner_fields}{_label_column_name(depths[-1])} bigint",
    )


def _find_skewed_prefixes(
    suffixes_df: DataFrame, depths: list[int], most: int
) -> DataFrame:
    """Return the prefixes, at any depth, whose estimated suffix count exceeds `most`.

    Counts are estimated from a sample. This affects only partitioning, as every suffix is still included in the tree.
    """
    fraction = min(_SAMPLES_PER_PREFIX / most, 1.0)
    prefixes_df = suffixes_df.sample(fraction, seed=0).select(
        F.explode(F.array(*_build_prefix_keys(depths))).alias("prefix")
    )
    return store(
        prefixes_df.groupBy("prefix")
        .count()
        .where(F.col("count") > most * fraction)
        .select("prefix")
    )


def _partition_by_prefix(
    suffixes_df: DataFrame, skewed_df: DataFrame, depths: list[int], num_groups: int
) -> DataFrame:
    """Assign each suffix a `group` by its shortest non-skewed prefix, and distribute groups round-robin to partitions.

    If even the longest prefix is skewed, its leaves all belong to one node. They are salted across all groups and
    flagged as `scattered`.
    """
    columns, candidate_keys = suffixes_df.columns, []
    for depth, prefix in zip(depths, _build_prefix_keys(depths)):
        join_key = f"crowded_{depth}"
        suffixes_df = suffixes_df.join(
            skewed_df.toDF(join_key), prefix == F.col(join_key), "left"
        )
        candidate_keys.append(F.when(F.col(join_key).isNull(), prefix))
    subtree_key = F.coalesce(*candidate_keys)
    group = F.pmod(
        F.coalesce(subtree_key, F.xxhash64("doc_id", "start")), F.lit(num_groups)
    )
    grouped_df = suffixes_df.select(
        *columns,
        subtree_key.isNull().alias("scattered"),
        group.cast("int").alias("group"),
    )
    return grouped_df.repartitionById(
        get_shuffle_partitions(suffixes_df.sparkSession), F.col("group")
    )


def _deep_leaves(suffixes_df: DataFrame, depths: list[int]) -> DataFrame:
    """Return leaves whose max-depth node has its first leaf (`source_id`, `source_start`) in an earlier document."""
    label_columns = [_label_column_name(depth) for depth in depths]
    schema = "doc_id bigint, variant bigint, start int, source_id bigint, source_start int, scattered_node bigint"
    leaves_df = store(
        suffixes_df.groupBy("group").applyInArrow(
            lambda group: _search_subtrees(group, label_columns), schema
        )
    )

    salted_df = leaves_df.where(F.col("scattered_node").isNotNull())
    first_leaves_df = store(
        salted_df.groupBy("scattered_node").agg(
            F.min(F.struct("source_id", "source_start")).alias("first")
        )
    )
    resolved_df = salted_df.join(first_leaves_df, "scattered_node").select(
        *_DOCUMENT_KEY_COLUMNS, "start", "first.*"
    )
    unsalted_df = leaves_df.where(F.col("scattered_node").isNull()).drop(
        "scattered_node"
    )
    return unsalted_df.unionByName(resolved_df.where("source_id < doc_id"))


def _search_subtrees(group: pa.Table, label_columns: list[str]) -> pa.Table:
    """Build one group's subtrees and return the leaves of their max-depth nodes, each with its node's first leaf."""
    leaves = group.sort_by(
        [(name, "ascending") for name in (*label_columns, "doc_id", "start")]
    )
    # Compute the level at which each leaf diverges from the previous one. An internal node at a given level is a run
    # of consecutive leaves that do not diverge above that level.
    branch_level = np.zeros(len(leaves), np.int8)
    on_same_path = np.ones(len(leaves) - 1, bool)
    for name in label_columns:
        edge_labels = leaves[name].to_numpy()
        on_same_path &= edge_labels[1:] == edge_labels[:-1]
        branch_level[1:] += on_same_path
    is_node_start = branch_level < len(label_columns)
    first_leaf = np.flatnonzero(is_node_start)[np.cumsum(is_node_start) - 1]

    doc_ids, starts, is_salted = (
        leaves[name].to_numpy() for name in ("doc_id", "start", "scattered")
    )
    output_indices = np.flatnonzero(is_salted | (doc_ids[first_leaf] < doc_ids))
    output_indices = output_indices[
        np.lexsort([starts[output_indices], doc_ids[output_indices]])
    ]
    salted_nodes = pa.array(
        leaves[label_columns[-1]].to_numpy()[output_indices],
        mask=~is_salted[output_indices],
    )
    leaf_keys = leaves.select([*_DOCUMENT_KEY_COLUMNS, "start"]).take(output_indices)
    columns = [
        *leaf_keys.columns,
        doc_ids[first_leaf[output_indices]],
        starts[first_leaf[output_indices]],
        salted_nodes,
    ]
    return pa.table(
        columns,
        [*leaf_keys.column_names, "source_id", "source_start", "scattered_node"],
    )


def _compute_minimisers(texts: list[bytes], min_words: int) -> pa.Array:
    """For each text, return the word spans whose windows of `min_words` words have the same minimizer.

    A window's minimizer is its smallest n-gram fingerprint, where n is half the window size, rounded up.
    """
    words = [text.split() for text in texts]
    offsets = compute_offsets(words)
    ngram_size = (min_words + 1) // 2
    minimizers = reduce_sliding_windows(
        hash_ngrams(hash_words(words), ngram_size),
        min_words - ngram_size + 1,
        np.minimum,
    )
    # Windows that cross a text boundary are split into their own spans and then filtered out.
    boundary_splits = np.clip(
        np.r_[offsets, offsets[1:] - min_words + 1], 0, len(minimizers)
    )
    split_points = np.union1d(
        np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1, boundary_splits
    )
    starts, stops = split_points[:-1], split_points[1:] + min_words - 1
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = stops <= offsets[row_indices + 1]
    starts, stops, row_indices = (
        starts[in_bounds],
        stops[in_bounds],
        row_indices[in_bounds],
    )
    relative_bounds = (
        (positions - offsets[row_indices]).astype(np.int32)
        for positions in (starts, stops)
    )
    spans = pa.StructArray.from_arrays(
        [minimizers[starts].view(np.int64), *relative_bounds],
        ["minimiser", "start", "stop"],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(len(texts) + 1)), spans
    )


def _extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row for each contiguous passage covered by a document's spans."""
    for batch in _slice_batches(batches):
        passages = []
        for row_index, (words, merged_spans) in enumerate(
            _iter_words_and_merged_spans(batch)
        ):
            passages += [
                (row_index, start, stop - start, b" ".join(words[start:stop]))
                for start, stop in merged_spans
            ]
        row_indices, starts, word_counts, texts = zip(*passages)
        columns = [
            pa.array(starts, pa.int32()),
            pa.array(word_counts, pa.int32()),
            pa.array(texts, pa.binary()),
        ]
        doc_keys = batch.select(_DOCUMENT_KEY_COLUMNS).take(list(row_indices))
        yield pa.record_batch(
            [*doc_keys.columns, *columns],
            [*_DOCUMENT_KEY_COLUMNS, "start", "n_words", "text"],
        )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the words covered by each document's spans."""
    for batch in _slice_batches(batches):
        word_counts, removed_counts, texts = [], [], []
        for words, merged_spans in _iter_words_and_merged_spans(batch):
            gaps = pairwise([(0, 0), *merged_spans, (len(words), len(words))])
            word_counts.append(len(words))
            removed_counts.append(sum(stop - start for start, stop in merged_spans))
            texts.append(
                b" ".join(
                    b" ".join(words[start:stop])
                    for (_, start), (stop, _) in gaps
                    if start < stop
                )
            )
        columns = [
            batch["doc_id"],
            word_counts,
            removed_counts,
            pa.array(texts, pa.binary()).view(pa.utf8()),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_words", "n_removed", "text"])


def _iter_words_and_merged_spans(
    batch: pa.RecordBatch,
) -> Iterator[tuple[list[bytes], list[list[int]]]]:
    """Yield each text's words and its spans merged into disjoint ranges."""
    for text, spans in zip(batch["text"].to_pylist(), batch["spans"]):
        merged_spans = []
        for start, stop in (
            spans.values.to_numpy().reshape(-1, 2).tolist() if spans.is_valid else ()
        ):
            if merged_spans and start <= merged_spans[-1][1]:
                merged_spans[-1][1] = max(merged_spans[-1][1], stop)
            else:
                merged_spans.append([start, stop])
        yield text.split(), merged_spans


def _group_spans_by_document(spans_df: DataFrame) -> DataFrame:
    """Collect each document's distinct spans into a flat array of start/stop pairs, sorted by start.

    The array size is bounded because a document has fewer spans than words.
    """
    sorted_spans = F.flatten(
        F.sort_array(F.collect_list(F.array("start", "stop")))
    ).alias("spans")
    return (
        spans_df.select(*_DOCUMENT_KEY_COLUMNS, "start", "stop")
        .distinct()
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(sorted_spans)
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[batch_slice]
        for batch in batches
        for batch_slice in iter_batch_slices(batch["text"])
    )


def _build_prefix_keys(depths: list[int]) -> list[Column]:
    """Build a hash key for a suffix's prefix at each depth."""
    return [
        F.xxhash64(*map(_label_column_name, depths[:level]))
        for level in range(1, len(depths) + 1)
    ]


def _label_column_name(depth: int) -> str:
    return f"label_{depth}"
