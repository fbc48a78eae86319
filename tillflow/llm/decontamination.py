"""Detects benchmark contamination in documents using word-level Wu-Manber search.

Wu and Manber, "A fast algorithm for multi-pattern searching", 1994.
"""

import string
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.columns import with_pushdown_barrier
from tillflow.llm.runtime import document_key, store, make_text_udf, to_utf8_bytes
from tillflow.llm.words import GOLDEN_GAMMA, compute_offsets

WINDOW_WORDS = 10
GROUP_BYTES = 8 << 20

_BLOCK_WORDS = 3
_LANE_WORDS = 256
_MATCHES_SCHEMA = "n_words bigint, hit_words array<int>, item_ids array<string>"
_HIT_COLUMNS = ("hit_words", "item_ids")

# Lowercase A-Z and replace non-alphanumeric ASCII characters with spaces.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)

BenchmarkItem = tuple[str | None, bytes]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, matched word positions (`hit_words`) and matching `item_ids` for each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A pattern is any `window`
    consecutive words of a benchmark `text`, or the entire text if it is shorter. Every word within an occurrence of a
    pattern counts as a hit. Both arrays are sorted, with ids compared as strings.

    The benchmark is broadcast in groups of at most `group_bytes`; a larger item gets its own group. Each group
    requires one scan of the documents. Only hits are retained between scans, and no text is materialized or shuffled.

    Null or empty text has no words, in either input. Duplicate documents each produce a row. Items with the same id
    count as one, and an item with a null id contributes to `hit_words` but not `item_ids`. Other columns are ignored.
    """
    matches, extra_hits = _find_benchmark_matches(docs, benchmark, window, group_bytes)
    results = docs.select(document_key().alias("key"), matches.alias("matches")).select(
        "key", "matches.*"
    )
    if extra_hits is not None:
        agg_exprs = (
            F.flatten(F.collect_list(name)).alias(f"more_{name}")
            for name in _HIT_COLUMNS
        )
        merged = {
            name: F.array_union(name, F.coalesce(f"more_{name}", name))
            for name in _HIT_COLUMNS
        }
        results = results.join(
            store(extra_hits.groupBy("key").agg(*agg_exprs)), "key", "left"
        )
        results = results.withColumns(
            {name: F.array_sort(values) for name, values in merged.items()}
        )
    return results.select("key.doc_id", "n_words", *_HIT_COLUMNS)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Return the rows of `docs`, unchanged, for which `find_contamination` reports no hits.

    If the benchmark spans several groups, a single anti join removes the documents matched by the later groups.
    """
    matches, extra_hits = _find_benchmark_matches(docs, benchmark, window, group_bytes)
    clean_docs = docs.where(F.size(matches["hit_words"]) == 0)
    if extra_hits is None:
        return clean_docs
    keyed_docs = clean_docs.select(
        document_key().alias("key"), F.struct("*").alias("row")
    )
    return keyed_docs.join(extra_hits, "key", "left_anti").select("row.*")


class WuManber:
    """Multi-pattern matcher for sequences of unsigned integers. Each row of `patterns` is one pattern."""

    def __init__(self, patterns: np.ndarray):
        self._patterns = patterns
        self._length = patterns.shape[1]
        self._block = min(_BLOCK_WORDS, (self._length + 1) // 2)
        self._bits = (4 * patterns.size).bit_length()
        # Shift table: how far a window can advance before its last block aligns with that block in some pattern.
        self._shifts = np.full(
            1 << self._bits,
            self._length - self._block + 1,
            np.min_scalar_type(self._length),
        )
        for end in range(self._block, self._length + 1):
            self._shifts[self._hash(patterns[:, end - self._block : end])] = (
                self._length - end
            )
        buckets = self._bucket(patterns)
        self._by_bucket = np.argsort(buckets)
        self._buckets = buckets[self._by_bucket]

    def find(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match."""
        matches = [np.empty((2, 0), np.int64)]
        if len(symbols) >= self._length:
            windows = sliding_window_view(symbols, self._length)
            starts = self.unskipped_starts(windows)
            buckets = self._bucket(windows[starts])
            entries, stops = (
                np.searchsorted(self._buckets, buckets, side)
                for side in ("left", "right")
            )
            while (pending := entries < stops).any():
                starts = starts[pending]
                entries = entries[pending]
                stops = stops[pending]
                candidates = self._by_bucket[entries]
                is_match = (windows[starts] == self._patterns[candidates]).all(axis=1)
                matches.append(np.stack([starts[is_match], candidates[is_match]]))
                entries = entries + 1
        return tuple(np.concatenate(matches, axis=1))

    def unskipped_starts(self, windows: np.ndarray) -> np.ndarray:
        """Return the window starts the shift table cannot rule out. The scan is vectorized with one cursor per lane."""
        cursors = np.arange(0, len(windows), _LANE_WORDS)
        stops = np.minimum(cursors + _LANE_WORDS, len(windows))
        candidate_starts = []
        while len(cursors):
            shifts = self._shifts[self._hash(windows[cursors, -self._block :])]
            candidate_starts.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_lane = cursors < stops
            cursors, stops = cursors[in_lane], stops[in_lane]
        return np.concatenate(candidate_starts)

    def _bucket(self, windows: np.ndarray) -> np.ndarray:
        """Combine the last block's hash with the prefix hash, which reduces collisions on common suffixes."""
        return (self._hash(windows[:, -self._block :]) << self._bits) | self._hash(
            windows[:, : -self._block]
        )

    def _hash(self, blocks: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(blocks), np.uint64)
        for symbols in blocks.T:
            hashes = (hashes + symbols) * GOLDEN_GAMMA
        return hashes >> (64 - self._bits)


class _ItemGroup:
    """A group of benchmark items. Each Python worker lazily builds lookup tables and caches them with the broadcast."""

    def __init__(self, items: list[BenchmarkItem], window: int):
        self._items, self._window = items, window
        self._ids = sorted({item_id for item_id, _ in items if item_id is not None})

    def match(self, texts: list[bytes]) -> pa.Array:
        words = [_split_words(text) for text in texts]
        symbols = self._encode(chain.from_iterable(words))
        doc_offsets = compute_offsets(words)
        is_hit = np.zeros(len(symbols), bool)
        matched_items = [set() for _ in texts]
        for length, (matcher, item_indices, item_offsets) in self._searches.items():
            starts, pattern_indices = matcher.find(symbols)
            doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
            within_doc = starts + length <= doc_offsets[doc_indices + 1]
            is_hit[starts[within_doc, None] + np.arange(length)] = True
            for doc_index, pattern_index in set(
                zip(
                    doc_indices[within_doc].tolist(),
                    pattern_indices[within_doc].tolist(),
                )
            ):
                matched_items[doc_index].update(
                    item_indices[
                        item_offsets[pattern_index] : item_offsets[pattern_index + 1]
                    ].tolist()
                )

        hits = np.flatnonzero(is_hit)
        hit_offsets = np.searchsorted(hits, doc_offsets)
        positions = (hits - np.repeat(doc_offsets[:-1], np.diff(hit_offsets))).astype(
            np.int32
        )
        item_ids = [
            [self._ids[index] for index in sorted(indices) if index >= 0]
            for indices in matched_items
        ]
        columns = (
            np.diff(doc_offsets),
            pa.ListArray.from_arrays(hit_offsets, positions),
            pa.array(item_ids, pa.list_(pa.utf8())),
        )
        return pa.StructArray.from_arrays(columns, ["n_words", "hit_words", "item_ids"])

    @cached_property
    def _vocabulary(self) -> dict[bytes, int]:
        unique_words = dict.fromkeys(
            word for _, text in self._items for word in _split_words(text)
        )
        return {word: word_id for word_id, word in enumerate(unique_words, start=1)}

    @cached_property
    def _searches(self) -> dict[int, tuple[WuManber, np.ndarray, np.ndarray]]:
        """Build a matcher and pattern-to-item index per pattern length, so short items don't slow longer patterns."""
        index_by_id = {item_id: index for index, item_id in enumerate(self._ids)}
        windows = defaultdict(list)
        item_indices = defaultdict(list)
        for item_id, text in self._items:
            symbols = self._encode(_split_words(text))
            if length := min(len(symbols), self._window):
                windows[length].append(sliding_window_view(symbols, length))
                item_indices[length].append(
                    np.full(
                        len(symbols) - length + 1,
                        index_by_id.get(item_id, -1),
                        np.int32,
                    )
                )
        matchers = {}
        for length in windows:
            patterns = np.concatenate(windows[length])
            order = np.lexsort(patterns.T)
            patterns = patterns[order]
            offsets = np.flatnonzero(
                np.r_[True, (patterns[1:] != patterns[:-1]).any(axis=1), True]
            )
            matchers[length] = (
                WuManber(patterns[offsets[:-1]]),
                np.concatenate(item_indices[length])[order],
                offsets,
            )
        return matchers

    def _encode(self, words: Iterator[bytes] | list[bytes]) -> np.ndarray:
        """Encode words as vocabulary ids, using 0 for out-of-vocabulary words."""
        return np.fromiter(map(self._vocabulary.get, words, repeat(0)), np.uint32)


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, group_bytes: int
) -> tuple[Column, DataFrame | None]:
    """Return the match column for the first item group and the materialized hits of the remaining groups, if any."""
    if window < 1:
        raise ValueError(f"window must be at least 1, got {window}")
    sc = docs.sparkSession.sparkContext
    groups = (
        sc.broadcast(_ItemGroup(items, window))
        for items in _iter_item_groups(benchmark, group_bytes)
    )
    matches = _match_group(docs, next(groups))
    extra_hits = [_materialize_hits(docs, group) for group in groups]
    return matches, reduce(DataFrame.unionByName, extra_hits) if extra_hits else None


def _match_group(docs: DataFrame, group: Broadcast) -> Column:
    return make_text_udf(
        docs.sparkSession, lambda texts: group.value.match(texts), _MATCHES_SCHEMA
    )("text")


def _materialize_hits(docs: DataFrame, group: Broadcast) -> DataFrame:
    """Materialize the group's hits, one row per matched document `key`, then destroy the broadcast."""
    results = docs.select(
        document_key().alias("key"),
        with_pushdown_barrier(_match_group(docs, group)).alias("matches"),
    )
    hits = results.select("key", "matches.hit_words", "matches.item_ids").where(
        F.size("hit_words") > 0
    )
    materialized_hits = store(hits.dropDuplicates(["key"]))
    group.destroy()
    return materialized_hits


def _iter_item_groups(
    benchmark: DataFrame, group_bytes: int
) -> Iterator[list[BenchmarkItem]]:
    """Yield size-limited item groups, fetching one partition at a time. An empty benchmark yields one empty group."""
    items, size = [], 0
    for item_id, text in benchmark.select(
        F.col("item_id").cast("string"), to_utf8_bytes("text")
    ).toLocalIterator():
        item_size = len(text) + len(item_id or "") + 1
        if items and size + item_size > group_bytes:
            yield items
            items, size = [], 0
        items.append((item_id, bytes(text)))
        size += item_size
    yield items
