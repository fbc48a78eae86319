"""Tests for BagMinHash signatures and near-duplicate clustering."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    generate_words,
    read_sample_rows,
    with_conflicting_columns,
)
from tillflow.llm.bagminhash import compute_signatures
from tillflow.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tillflow.llm.queries import document_duplicate_classes
from tillflow.llm.runtime import store


def bag(weights):
    nonzero_indices = np.flatnonzero(weights)
    return (
        nonzero_indices.astype(np.uint64),
        np.array(weights, np.int64)[nonzero_indices],
    )


def brute_force_clusters(docs, width=5):
    """Return each document's cluster id and size, using the exact similarity of all pairs that share a shingle."""
    bags, inverted_index = {}, defaultdict(list)
    for doc_id, text in docs:
        words = text.encode().lower().split()
        bags[doc_id] = Counter(
            tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
        )
        for shingle in bags[doc_id]:
            inverted_index[shingle].append(doc_id)
    clusters = {doc_id: {doc_id} for doc_id in bags}
    for a, b in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        if (
            b not in clusters[a]
            and 5 * (bags[a] & bags[b]).total() >= 4 * (bags[a] | bags[b]).total()
        ):
            clusters.update(dict.fromkeys(merged := clusters[a] | clusters[b], merged))
    return [
        (doc_id, min(members), len(members)) for doc_id, members in clusters.items()
    ]


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1] * 90 + [0] * 10, [0] * 10 + [1] * 90),
        ([3], [4]),
        ([5, 1, 0], [7, 2, 3]),
        ([1000, 1, 1], [1, 1, 1000]),
        ([600_000_000, 40], [1_000_000_000, 1]),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    size = 20_000
    jaccard = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    signature_a, signature_b = compute_signatures([bag(one), bag(other)], size)
    assert (
        abs((signature_a == signature_b).mean() - jaccard)
        < 4 * (jaccard * (1 - jaccard) / size) ** 0.5
    )


def test_signature_is_independent_of_batch():
    bags = [bag([2, 1, 9]), bag([]), bag([1] * 100_000), bag([1])]
    unbatched = np.concatenate(
        [compute_signatures([single_bag], 64) for single_bag in bags]
    )
    assert (compute_signatures(bags, 64) == unbatched).all() and not unbatched[1].any()


def test_clusters_match_brute_force_near_threshold(spark):
    rng, texts = random.Random(0), []
    for group in range(12):
        versions = [generate_words(group, 100)]
        for step in range(25):
            edited = list(rng.choice(versions))
            for position in rng.sample(range(100), rng.randrange(4)):
                edited[position] = f"edit{step}"
            versions.append(edited)
        texts += rng.sample(versions, 18)
    texts += [
        generate_words(100, 60) + generate_words(200 + i, 1 + i // 3)
        for i in range(120)
    ]
    rng.shuffle(texts)
    docs = list(enumerate(map(" ".join, texts)))
    assert_same_rows(
        cluster_near_duplicates(documents(spark, docs)), brute_force_clusters(docs)
    )


def test_finds_duplicate_pair_when_neither_matches_bucket_pivot(spark):
    # With a single band, a group's three pairs usually share one LSH bucket, whose pivot matches only its own pair.
    suffixes = [
        (group, generate_words(f"{group} {pair}", 110))
        for group in range(6)
        for pair in range(3)
    ]
    texts = [
        [*generate_words(group, 800), *suffix, last_word]
        for group, suffix in suffixes
        for last_word in "xy"
    ]
    docs = list(enumerate(map(" ".join, texts)))
    clusters_df = cluster_near_duplicates(
        documents(spark, docs),
        SimilarityConfig(shingle_words=1, bands=1, rows_per_band=1),
    )
    assert_same_rows(clusters_df, brute_force_clusters(docs, width=1))


def test_similarity_weights_repeated_shingles_and_threshold_is_inclusive(spark):
    words = generate_words(0, 14)
    phrase = " ".join(generate_words(1, 6)) + " "
    texts = [
        " ".join(words),
        " ".join(words[:12]),
        " ".join(words[3:]),
        phrase * 10,
        phrase * 30,
        phrase * 33,
    ]
    assert collect_sorted_rows(
        cluster_near_duplicates(documents(spark, texts)), "doc_id", "class_id"
    ) == list(enumerate([0, 0, 2, 3, 4, 4]))


def test_clusters_and_deduplicates_edge_case_rows(spark):
    long_doc_words = generate_words(0, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (4, "Two words"),
        (None, "two\twords"),
        (None, "alone"),
    ]
    rows += [
        (5, " ".join(long_doc_words)),
        (6, " ".join(long_doc_words[500:])),
        (6, "another text under the same id"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    expected = [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 3),
        (4, 4, 3),
        (None, 4, 3),
        (None, None, 1),
    ]
    assert_same_rows(
        cluster_near_duplicates(docs), [*expected, (5, 5, 2), (6, 5, 2), (6, 6, 1)]
    )
    expected_deduped_df = with_conflicting_columns(
        documents(spark, [rows[i] for i in (0, 3, 6, 7, 9)])
    )
    assert_same_rows(drop_near_duplicates(docs), expected_deduped_df)


def test_texts_are_shuffled_once_per_lookup(spark, stage_plans):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert (
        store(
            drop_near_duplicates(documents(session, ["one", "two"]).repartition(2))
        ).count()
        == 2
    )
    lookup_plans = [plan for plan in stage_plans if "row_number" in plan]
    assert [plan.count("Exchange hashpartitioning(key") for plan in lookup_plans] == [
        2,
        2,
    ]
    assert not any("hashpartitioning(cast" in plan for plan in lookup_plans)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, sample):
    expected = brute_force_clusters(
        read_sample_rows(sample, "documents", "doc_id", "text")
    )
    assert_same_rows(
        document_duplicate_classes(spark, sample),
        [(*row, row[0] == row[1]) for row in expected],
    )
