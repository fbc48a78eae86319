"""Tests for substring deduplication, which removes passages that appear in an earlier document."""

import random

import pytest

from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tillflow.llm import substrings
from tillflow.llm.substrings import remove_repeated_passages, find_repeated_passages


def brute_force_deduplicate(docs, ngram_size):
    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in docs]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(row for row in tokenized_docs if row[0] is not None):
        for start in range(len(words) - ngram_size + 1):
            first_doc_by_ngram.setdefault(
                tuple(words[start : start + ngram_size]), doc_id
            )
    for doc_id, words in tokenized_docs:
        starts = range(len(words) if doc_id is not None else 0)
        duplicate_starts = (
            start
            for start in starts
            if first_doc_by_ngram.get(tuple(words[start : start + ngram_size]), doc_id)
            < doc_id
        )
        removed_positions = {
            position
            for start in duplicate_starts
            for position in range(start, start + ngram_size)
        }
        deduplicated_text = b" ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), deduplicated_text.decode()


@pytest.mark.parametrize(("size", "group_suffixes"), [(1, 1000), (4, 20), (11, 1000)])
def test_deduplication_matches_brute_force(spark, size, group_suffixes):
    rng = random.Random(size)
    vocabulary = ["a", "A", "é", "b,", "c"][: 2 if size > 5 else 5]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(50))) for _ in range(60)]
    docs = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *texts, "a " * 300, "a\n" * 200],
            start=-5,
        )
    )
    docs += [docs[30], docs[-1], (docs[31][0], texts[0]), (None, texts[1])]
    rng.shuffle(docs)
    deduplicated_df = remove_repeated_passages(
        with_conflicting_columns(documents(spark, docs)), size, group_suffixes
    )
    assert_same_rows(deduplicated_df, list(brute_force_deduplicate(docs, size)))


def test_repeated_passages_are_maximal_and_identify_source_document(spark):
    shared_passage = generate_words(0, 120)
    unshared_passage = generate_words(1, 60)
    tokenized_docs = [
        generate_words(2, 7) + shared_passage,
        generate_words(3, 200_000) + shared_passage[10:],
        shared_passage[:49],
        shared_passage[:50],
        unshared_passage + unshared_passage,
    ]
    repeats_df = find_repeated_passages(
        documents(spark, [" ".join(words) for words in tokenized_docs])
    )
    assert collect_sorted_rows(repeats_df) == [
        (1, 200_000, 110, 0, 17),
        (3, 0, 50, 0, 7),
    ]


def test_frequent_prefixes_and_passages_do_not_skew_suffix_groups(spark, monkeypatch):
    group_sizes = []
    original_deep_leaves = substrings._deep_leaves

    def record_group_sizes(suffixes, depths):
        group_sizes.extend(
            row["count"] for row in suffixes.groupBy("group").count().collect()
        )
        return original_deep_leaves(suffixes, depths)

    monkeypatch.setattr(substrings, "_deep_leaves", record_group_sizes)
    texts = [" the ".join(generate_words(seed // 2, 30)) for seed in range(200)] + [
        " ".join(generate_words(-1000, 10))
    ] * 5000
    docs = list(enumerate(texts))
    assert_same_rows(
        remove_repeated_passages(documents(spark, docs), 10, 400),
        list(brute_force_deduplicate(docs, 10)),
    )
    assert sum(group_sizes) == 15_000 and max(group_sizes) < 600


@pytest.mark.parametrize("texts", [[], [None, "short"]], ids=["no rows", "no suffixes"])
def test_handles_empty_input_and_short_documents(spark, texts):
    assert_same_rows(
        remove_repeated_passages(documents(spark, texts)),
        list(brute_force_deduplicate(enumerate(texts), 50)),
    )
