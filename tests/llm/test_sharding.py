"""Tests for Hilbert-curve sharding."""

import zlib
from collections import defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tillflow.llm.queries import document_shards
from tillflow.llm.sharding import (
    assign_hilbert_shards,
    compute_shard_bounds,
    with_hilbert_index,
    write_shards,
)


def assert_balanced_and_contiguous(sharded, num_shards):
    slots_by_shard = defaultdict(list)
    rows = collect_sorted_rows(sharded, "shard", "slot", "curve_index")
    for shard, slot, _ in rows:
        slots_by_shard[shard].append(slot)
    shard_sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(shard_sizes) == len(rows) and max(shard_sizes) - min(shard_sizes) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert [index for *_, index in rows] == sorted(index for *_, index in rows)


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 3), (2, 4), (3, 3)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, dimensions, bits):
    axes = list("xyz"[:dimensions])
    grid_df = spark.createDataFrame(
        list(product(range(2**bits), repeat=dimensions)), axes
    )
    path = collect_sorted_rows(
        with_hilbert_index(grid_df.withColumn("point", F.array(*axes)), axes, bits),
        "curve_index",
        "point",
    )
    assert [index for index, _ in path] == list(range(2 ** (bits * dimensions)))
    assert {
        sum(abs(a - b) for a, b in zip(point, next_point))
        for (_, point), (_, next_point) in pairwise(path)
    } == {1}


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    grid_df = spark.range(1024).selectExpr(
        "pow(2, id % 32) AS x", "format_string('%02d', id div 32) AS y"
    )
    write_shards(
        assign_hilbert_shards(grid_df, ["x", "y"], 16, bits=4), str(tmp_path / "shards")
    )
    bounds = compute_shard_bounds(
        spark.read.parquet(str(tmp_path / "shards")), ["x", "y"]
    ).collect()
    assert [row.n_rows for row in bounds] == [64] * 16
    assert sum(row.min_x <= 2**10 <= row.max_x for row in bounds) == 4
    assert sum(row.min_y <= "20" <= row.max_y for row in bounds) == 4


def test_handles_nulls_duplicates_skew_and_conflicting_columns(spark):
    rows = [(None, text) for text in [*EDGE_CASE_TEXTS, "long " * 200_000]] + [
        (7, "same", "en", "hot", 4)
    ] * 40
    docs_df = with_conflicting_columns(documents(spark, rows))
    sharded_df = assign_hilbert_shards(docs_df, ["source", "n_chars"], 5, bits=2)
    assert_balanced_and_contiguous(sharded_df, 5)
    assert sharded_df.columns == docs_df.columns
    assert collect_sorted_rows(
        sharded_df, "doc_id", "text", "row", "rank"
    ) == collect_sorted_rows(docs_df, "doc_id", "text", "row", "rank")


@pytest.mark.parametrize("count", [0, 2])
def test_fewer_rows_than_shards(spark, count):
    sharded_df = assign_hilbert_shards(documents(spark, ["text"] * count), ["lang"], 24)
    assert sharded_df.count() == count
    assert_balanced_and_contiguous(sharded_df, 24)


def test_rejects_hilbert_index_overflow(spark):
    with pytest.raises(ValueError, match="cannot index"):
        assign_hilbert_shards(documents(spark, []), ["lang"] * 7, 2, bits=10)


def test_query_shards_every_document_without_python_udfs(spark, sample, stage_plans):
    sharded = document_shards(spark, sample).toArrow()
    encoded_docs = [
        (doc_id, text.encode())
        for doc_id, text in read_sample_rows(sample, "documents", "doc_id", "text")
    ]
    expected = sorted(
        (doc_id, len(text) + 8, zlib.crc32(text), "rows", None)
        for doc_id, text in encoded_docs
    )
    assert (
        collect_sorted_rows(
            sharded, "doc_id", "size", "text_crc32", "law", "grown_shard"
        )
        == expected
    )
    assert_balanced_and_contiguous(sharded, 24)
    assert stage_plans and not any(
        "Python" in plan or "Arrow" in plan for plan in stage_plans
    )
