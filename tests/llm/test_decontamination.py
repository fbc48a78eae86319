"""Tests for benchmark decontamination using Wu-Manber search."""

import random
import re

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    BENCHMARK_ITEM_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    table,
    with_conflicting_columns,
)
from tillflow.llm import decontamination
from tillflow.llm.decontamination import WuManber, drop_contaminated, find_contamination


def split_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force_contamination(docs, items, window):
    for doc_id, text in docs:
        words, hit_positions, item_ids = split_words(text), set(), set()
        for item_id, item_words in (
            (item_id, split_words(text)) for item_id, text in items
        ):
            size = min(window, len(item_words))
            patterns = {
                tuple(item_words[i : i + size])
                for i in range(len(item_words) - size + 1)
            } - {()}
            for i in (
                i for i in range(len(words)) if tuple(words[i : i + size]) in patterns
            ):
                hit_positions.update(range(i, i + size))
                item_ids.add(item_id)
        yield doc_id, len(words), tuple(sorted(hit_positions)), tuple(
            sorted(map(str, item_ids - {None}))
        )


@pytest.mark.parametrize("length", [1, 2, 3, 6, 10])
def test_wu_manber_matches_brute_force(length):
    rng = np.random.default_rng(length)
    symbols = rng.integers(0, 3, 5000).astype(np.uint32)
    windows = sliding_window_view(symbols, length)
    patterns = np.unique(windows[[0, -1, *rng.integers(0, len(windows), 20)]], axis=0)
    expected = np.argwhere((windows[:, None] == patterns).all(axis=2)).tolist()
    assert (
        sorted(np.column_stack(WuManber(patterns).find(symbols)).tolist()) == expected
    )


def test_shift_table_skips_most_positions_in_unrelated_text():
    rng = np.random.default_rng(0)
    matcher = WuManber(rng.integers(0, 1000, (500, 10)).astype(np.uint32))
    windows = sliding_window_view(rng.integers(0, 1000, 100_000).astype(np.uint32), 10)
    assert len(matcher.unskipped_starts(windows)) < 1000


@pytest.mark.parametrize(
    "group_bytes", [150, 10_000], ids=["several groups", "one group"]
)
def test_find_contamination_matches_brute_force(spark, group_bytes):
    rng = random.Random(1)

    def make_text(size):
        return "".join(
            rng.choice(["a", "B", "b", "é", "É", "7"]) + rng.choice(" ,_\n-")
            for _ in range(size)
        )

    items = [(i % 11, make_text(rng.randrange(3, 9))) for i in range(20)]
    items += [(None, make_text(4)), (30, None), (31, "?!"), (32, "ONE"), items[0]]
    docs = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *(make_text(rng.randrange(60)) for _ in range(60))]
        )
    )
    docs += [docs[-1], (None, items[1][1])]
    actual_df = find_contamination(
        with_conflicting_columns(documents(spark, docs)),
        table(spark, BENCHMARK_ITEM_SCHEMA, items),
        4,
        group_bytes,
    )
    assert_same_rows(actual_df, list(brute_force_contamination(docs, items, 4)))


def test_matches_at_end_of_long_document_but_not_across_documents(spark):
    item_words = generate_words(0, 12)
    texts = [
        generate_words(1, 300_000) + item_words[2:],
        item_words[:9],
        item_words[9:],
        item_words[:6],
        item_words[6:],
    ]
    docs = with_conflicting_columns(
        documents(spark, [" ".join(words) for words in texts])
    ).coalesce(1)
    clean_df = drop_contaminated(
        docs, table(spark, BENCHMARK_ITEM_SCHEMA, [(1, " ".join(item_words))])
    )
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        docs.where("doc_id > 0")
    )


def test_materializes_only_hits_between_benchmark_groups(spark, monkeypatch):
    stored_dfs, store = [], decontamination.store

    def store_spy(df):
        stored_dfs.append(store(df))
        return stored_dfs[-1]

    monkeypatch.setattr(decontamination, "store", store_spy)
    items = [(seed, " ".join(generate_words(seed, 12))) for seed in range(3)]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        *[(None, "nothing leaked")] * 2,
    ]
    contaminated_rows = [*items, items[2], (None, items[1][1])]
    docs = with_conflicting_columns(documents(spark, clean_rows + contaminated_rows))
    clean_df = drop_contaminated(
        docs, table(spark, BENCHMARK_ITEM_SCHEMA, items), group_bytes=1
    )
    assert clean_df.columns == docs.columns
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        with_conflicting_columns(documents(spark, clean_rows))
    )
    assert all(
        hits_df.columns == ["key", "hit_words", "item_ids"] for hits_df in stored_dfs
    )
    assert [hits_df.count() for hits_df in stored_dfs] == [2, 1]


@pytest.mark.parametrize("operator", [find_contamination, drop_contaminated])
def test_single_group_searches_once_without_shuffle(spark, operator):
    result = operator(
        documents(spark, ["a b"]), table(spark, BENCHMARK_ITEM_SCHEMA, [(1, "b")])
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert plan.count("in_slices(") == 1 and "Exchange" not in plan


def test_empty_tables(spark):
    assert find_contamination(
        documents(spark, []), table(spark, BENCHMARK_ITEM_SCHEMA, [(1, "a")])
    ).isEmpty()
    assert collect_sorted_rows(
        find_contamination(
            documents(spark, ["a b"]), table(spark, BENCHMARK_ITEM_SCHEMA, [])
        )
    ) == [(0, 2, (), ())]
