"""Tests for splitting documents into pieces and packing them into sequences."""

import random
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tillflow.llm.packing import (
    SequenceLayout,
    assemble_sequences,
    pack_best_fit_decreasing,
    pack_pieces,
    reduce_by_dominance,
)
from tillflow.llm.pieces import CachingEncoder, tokenize_into_pieces
from tillflow.llm.queries import PACKING_TOKENIZER, packed_pieces
from tillflow.llm.runtime import get_tokenizer_path


def expected_pieces(docs, max_length):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), max_length)):
            chunk = ids[start : start + max_length]
            yield doc_id, piece, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def get_sequence_sizes(packed, capacity):
    sizes = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == sizes[sequence_id] and offset + length <= capacity
        sizes[sequence_id] += length
    return list(sizes.values())


@cache
def fewest_sequences(lengths, capacity):
    if not lengths:
        return 0
    first, *rest = lengths
    subsets = {
        subset for size in range(len(rest) + 1) for subset in combinations(rest, size)
    }
    remainders = (
        Counter(rest) - Counter(subset)
        for subset in subsets
        if first + sum(subset) <= capacity
    )
    return 1 + min(
        fewest_sequences(tuple(sorted(remainder.elements())), capacity)
        for remainder in remainders
    )


def expand_layouts(layouts):
    return [layout.lengths for layout in layouts for _ in range(layout.copies)]


def test_dominance_reduction_preserves_optimality():
    rng, fixed_set_sizes = random.Random(0), set()
    for _ in range(1500):
        lengths = sorted(
            rng.randint(rng.choice([1, 5]), rng.choice([10, 14, 24])) for _ in range(8)
        )
        fixed_layouts, counts = reduce_by_dominance(np.bincount(lengths, minlength=25))
        remaining, sequences = np.repeat(
            np.arange(25), counts
        ).tolist(), expand_layouts(fixed_layouts)
        assert (
            sorted(
                [*remaining, *(length for sequence in sequences for length in sequence)]
            )
            == lengths
        )
        assert all(sum(sequence) <= 24 for sequence in sequences)
        assert len(sequences) + fewest_sequences(
            tuple(remaining), 24
        ) == fewest_sequences(tuple(lengths), 24)
        fixed_set_sizes.update(map(len, sequences))
    assert fixed_set_sizes == {1, 2, 3}


def test_dominance_reduction_repeats_layouts_up_to_available_counts():
    counts = np.zeros(11, np.int64)
    counts[[10, 7, 3, 1]] = 10**12, 5 * 10**11, 6 * 10**11, 9
    fixed_layouts, remaining = reduce_by_dominance(counts)
    assert fixed_layouts == [
        SequenceLayout((10,), 10**12),
        SequenceLayout((7, 3), 5 * 10**11),
    ]
    assert remaining.tolist() == [0, 9, 0, 10**11, 0, 0, 0, 0, 0, 0, 0]


def test_histogram_best_fit_matches_naive_best_fit():
    rng = random.Random(1)
    for _ in range(200):
        lengths, loads = [rng.randint(1, rng.choice([6, 30])) for _ in range(60)], []
        for length in sorted(lengths, reverse=True):
            best_load = max((load for load in loads if load + length <= 30), default=0)
            loads = [
                *(Counter(loads) - Counter([best_load])).elements(),
                best_load + length,
            ]
        assert sorted(
            map(
                sum,
                expand_layouts(
                    pack_best_fit_decreasing(np.bincount(lengths, minlength=31))
                ),
            )
        ) == sorted(loads)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_caching_encoder_matches_reference_tokenizer(name):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    parts = [
        *"aJs .,;!?'-#\"\n\t1<|éÉßİǅж\u030c\u00a0Σ語",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *("".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(3000)),
    ]
    encoded = CachingEncoder(tokenizer.to_str()).encode(
        [text.encode() for text in texts]
    )
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == expected


def test_edge_case_documents_round_trip_through_packing(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a " * 15, "a " * 16, "long text " * 20_000]),
        (None, "copy"),
        (None, "copy"),
    ]
    pieces = tokenize_into_pieces(
        with_conflicting_columns(documents(spark, rows)),
        get_tokenizer_path(PACKING_TOKENIZER),
        16,
    )
    packed = pack_pieces(with_conflicting_columns(pieces), 16)
    assert_same_rows(packed.select(*pieces.columns), list(expected_pieces(rows, 16)))
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed), "sequence_id", "ids")
    )
    assert [len(ids) // 4 for ids in sequences.values()] == get_sequence_sizes(
        packed, 16
    )
    for sequence_id, offset, ids in collect_sorted_rows(
        packed, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id].startswith(ids, 4 * offset)


@pytest.mark.parametrize("texts", [[], [None]], ids=["no rows", "no text"])
def test_handles_empty_input_and_null_text(spark, texts):
    pieces = tokenize_into_pieces(
        documents(spark, texts), get_tokenizer_path(PACKING_TOKENIZER), 8
    )
    assert get_sequence_sizes(pack_pieces(pieces, 8), 8) == [1] * len(texts)


def test_rejects_pieces_with_invalid_length(spark):
    rows = [(1, 0, 9), (2, 0, None), (3, 0, 0), (4, 0, 8)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(pieces, 8)


def test_query_packs_all_pieces_with_near_full_utilization(spark, sample):
    packed = packed_pieces(spark, sample).toArrow()
    expected = expected_pieces(
        read_sample_rows(sample, "documents", "doc_id", "text"), 2048
    )
    checksums = sorted((*piece, zlib.crc32(ids)) for *piece, ids in expected)
    assert (
        collect_sorted_rows(packed, "doc_id", "piece", "start", "length", "ids_crc32")
        == checksums
    )
    sizes = get_sequence_sizes(packed, 2048)
    assert len(sizes) <= 1.005 * sum(sizes) / 2048 + 1
