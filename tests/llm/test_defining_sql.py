"""Tests that corpus queries match their reference SQL."""

from importlib import resources

import duckdb
import pytest

from tests.comparison import assert_same_rows
from tillflow import llm
from tillflow.llm import queries


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.repeated_passage_removal]
)
def test_query_matches_reference_sql(spark, sample, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{sample}/{name}.parquet'")
        expected = connection.sql(
            (resources.files(llm) / f"{query.__name__}.sql").read_text()
        ).to_arrow_table()
    result = query(spark, sample).toArrow()
    assert (result.schema.names, result.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(result, expected)
