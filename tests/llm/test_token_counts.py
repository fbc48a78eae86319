"""Tests for byte-pair encoding (BPE) token counts."""

import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tillflow.llm.queries import COUNTING_MODEL, document_token_counts
from tillflow.llm.runtime import get_tokenizer_path
from tillflow.llm.token_counts import BpeTokenCounter, count_merges, count_tokens


@pytest.fixture(scope="module")
def library_count():
    processor = SentencePieceProcessor(model_file=get_tokenizer_path(COUNTING_MODEL))
    return lambda text: len(processor.encode(text or ""))


@pytest.mark.parametrize(
    ("text", "ranks", "merges"),
    [
        ("", {}, 0),
        ("abcd", {"ab": 1, "cd": 2, "bc": 3}, 2),
        ("abcd", {"ab": 1, "cd": 2, "bc": 0}, 1),
        ("abcd", {"bc": 0, "bcd": 5, "abcd": 1}, 3),
        ("aaab", {"aa": 0, "ab": 1}, 2),
        ("abc", {"abc": 0}, 0),
    ],
)
def test_merges_lowest_rank_first_and_leftmost_on_ties(text, ranks, merges):
    assert count_merges(text, ranks) == merges


def test_counts_match_sentencepiece_on_random_text(library_count):
    rng = random.Random(0)
    fragments = [
        *"aeinst  .-=\n\r\t01é▁ла語\U0001f9ff\u0e01\x00",
        "the",
        "ing",
        " " * 7,
        " " * 19,
        "----",
        "<s>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(5000)]
    counter = BpeTokenCounter(Path(get_tokenizer_path(COUNTING_MODEL)).read_bytes())
    assert counter.count([text.encode() for text in texts]).tolist() == [
        library_count(text) for text in texts
    ]


def test_count_tokens_handles_edge_cases(spark, library_count):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a" * 100_000, "many words " * 300_000]),
        (None, "copy"),
        (None, "copy"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    model_path = get_tokenizer_path(COUNTING_MODEL)
    expected = [(doc_id, library_count(text)) for doc_id, text in rows]
    assert_same_rows(
        count_tokens(docs_df, model_path).select("doc_id", "n_tokens"), expected
    )
    assert count_tokens(documents(spark, [None]), model_path).first().n_tokens == 0
    assert count_tokens(documents(spark, []), model_path).collect() == []


def test_query_counts_tokens_for_every_document(spark, sample, library_count):
    reference_counts = [
        (*row, library_count(row[1]))
        for row in read_sample_rows(sample, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, len(text.encode()), count, count > 4096)
        for doc_id, text, count in reference_counts
    ]
    assert_same_rows(document_token_counts(spark, sample), expected)
