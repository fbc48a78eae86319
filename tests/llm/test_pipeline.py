"""Tests for the pipeline stages from raw documents to packed sequences. The email address is synthetic."""

import pytest

import corpus_pipeline
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    BENCHMARK_ITEM_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    table,
    with_conflicting_columns,
)
from tillflow.llm.queries import build_packing_manifest

CLEAN, LEAK, OTHER = (" ".join(generate_words(seed, 80)) for seed in range(3))
LONG_TEXT = " ".join(generate_words(3, 30_000))


@pytest.fixture
def folder(spark, tmp_path):
    table(spark, BENCHMARK_ITEM_SCHEMA, [(1, LEAK)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_pipeline_applies_all_stages(spark, folder):
    rows = [
        (1, "too short"),
        (2, CLEAN),
        (2, CLEAN),
        (3, f"{CLEAN} again"),
        (4, " ".join(generate_words(4, 50) + LEAK.upper().split()[20:30])),
        (5, f"{OTHER} ann [at] example [dot] org"),
        (None, LONG_TEXT),
        (6, None),
    ]
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{folder}/documents.parquet"
    )
    expected_df = build_packing_manifest(
        documents(spark, [(2, CLEAN), (5, f"{OTHER} [EMAIL]"), (None, LONG_TEXT)])
    )
    assert_same_rows(corpus_pipeline.run(spark, folder), expected_df)


@pytest.mark.parametrize(
    ("name", "rows_out"),
    [
        ("quality_rules", 3),
        ("near_duplicates", 8),
        ("decontamination", 11),
        ("personal_data", 11),
        ("packing", 11),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, folder, name, rows_out):
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, LONG_TEXT, (None, CLEAN), (None, CLEAN)])
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, folder)
    if name == "packing":
        result_df = result_df.where("piece = 0")
    else:
        assert result_df.dtypes == docs_df.dtypes
    assert len(collect_sorted_rows(result_df)) == rows_out


def test_empty_input_produces_empty_manifest(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
