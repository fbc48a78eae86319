"""Test lake table lookup by name, versioning, idempotent retries and concurrent writes."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from tests.builders import create_df
from tests.comparison import collect_sorted_rows
from tillflow import Lake
from tillflow.sources.filesystem import Folder
from tillflow.sources.lake import UnknownTableError
from tillflow.sources.layouts import LAYOUTS, SERVING_LAYOUTS, TableLayout
from tillflow.sources.tables import AppendOnlyTableError, WriteId
from tillflow.sources.versioned import ConcurrentWriteError

MONDAY = date(2025, 4, 28)
TUESDAY = date(2025, 4, 29)
DAILY_LAYOUT = TableLayout(
    {"sale_date": "date", "cents": "bigint"}, LAYOUTS["sales_daily"].partitioning
)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(
        spark, str(tmp_path / "a lake"), layouts={**LAYOUTS, "days": DAILY_LAYOUT}
    )


@pytest.fixture
def table(lake):
    return lake.table("days")


def days(spark, *rows):
    return create_df(
        spark,
        DAILY_LAYOUT.columns,
        [{"sale_date": sale_date, "cents": cents} for sale_date, cents in rows],
    )


def content(df):
    return collect_sorted_rows(df, "sale_date", "cents")


@pytest.mark.parametrize("name", SERVING_LAYOUTS)
def test_unwritten_table_is_empty_with_declared_schema(lake, name):
    assert lake.read(name).dtypes == list(SERVING_LAYOUTS[name].columns.items())
    assert lake.read(name).isEmpty()


def test_unknown_table_name_raises(lake):
    with pytest.raises(UnknownTableError, match="sales_hourly"):
        lake.read("sales_hourly")


def test_sink_table_rejects_time_travel_and_overwrite(lake):
    lake = replace(lake, versioned=False)
    with pytest.raises(AppendOnlyTableError):
        lake.read("alerts", version=0)
    with pytest.raises(AppendOnlyTableError):
        lake.table("alerts").replace(lake.read("alerts"))


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_replace_overwrites_only_target_partitions_and_retains_old_versions(
    spark, lake, file_format
):
    table = replace(lake, format=file_format).table("days")
    table.append(days(spark, (MONDAY, 1), (TUESDAY, 2), (None, 3)))
    table.replace(days(spark, (TUESDAY, 20), (None, 30)))
    table.replace(days(spark), [MONDAY])

    assert content(table.read(version=0)) == [(None, 3), (MONDAY, 1), (TUESDAY, 2)]
    assert content(table.read(version=1)) == [(None, 30), (MONDAY, 1), (TUESDAY, 20)]
    assert content(table.read()) == [(None, 30), (TUESDAY, 20)]
    assert content(table.read([None])) == [(None, 30)]
    with pytest.raises(LookupError, match="no version 3"):
        table.read(version=3)


def test_append_is_idempotent_per_write_id(spark, table):
    for write_id in [
        WriteId("job", 0),
        WriteId("job", 1),
        WriteId("job", 1),
        WriteId("job", 0),
        WriteId("other", 0),
    ]:
        table.append(days(spark, (MONDAY, write_id.number)), write_id)
    assert content(table.read()) == [(MONDAY, 0), (MONDAY, 0), (MONDAY, 1)]


def test_merge_supports_unpartitioned_table(spark, lake):
    def sum_by_date(df):
        return df.groupBy("sale_date").agg(F.sum("cents").alias("cents"))

    table = replace(
        lake, layouts={"totals": TableLayout({"sale_date": "date", "cents": "bigint"})}
    ).table("totals")
    table.merge(days(spark, (MONDAY, 1), (TUESDAY, 2)), sum_by_date)
    table.merge(days(spark, (MONDAY, 10)), sum_by_date)
    assert content(table.read()) == [(MONDAY, 11), (TUESDAY, 2)]


def test_latest_version_is_found_for_any_commit_log_length(table):
    assert table.latest_version() is None
    for version in range(10):
        table.rewrite([], lambda existing_df: existing_df)
        assert table.latest_version() == version


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(days(spark, (MONDAY, 1)))
    with pytest.raises(Exception, match="disk full"):
        table.rewrite(
            [MONDAY],
            lambda existing_df: existing_df.withColumn(
                "cents", F.raise_error("disk full")
            ),
        )
    assert content(table.read()) == [(MONDAY, 1)]


def test_uncommitted_first_write_is_invisible_to_unversioned_reader(
    spark, lake, monkeypatch
):
    writer = lake.table("alerts")
    monkeypatch.setattr(
        Folder, "make_folder", Mock(side_effect=OSError("storage went away"))
    )
    with pytest.raises(OSError):
        writer.append(create_df(spark, writer.layout.columns, [{"event_id": "a"}]))
    assert replace(lake, versioned=False).read("alerts").isEmpty()


def test_rewrite_conflicts_with_concurrent_append_only_in_same_partition(spark, table):
    table.append(days(spark, (MONDAY, 1)))

    def make_transform_with_concurrent_append(sale_date):
        def append_and_double(existing_df):
            table.append(days(spark, (sale_date, 7)))
            return existing_df.withColumn("cents", F.col("cents") * 2)

        return append_and_double

    table.rewrite([MONDAY], make_transform_with_concurrent_append(TUESDAY))
    with pytest.raises(ConcurrentWriteError):
        table.rewrite([MONDAY], make_transform_with_concurrent_append(MONDAY))
    assert content(table.read()) == [(MONDAY, 2), (MONDAY, 7), (TUESDAY, 7)]


def test_compaction_preserves_concurrent_appends_and_conflicts_with_overwrite(
    spark, table
):
    def compact_with_concurrent_write(write_fn):
        def inject_write(existing_df):
            write_fn(days(spark, (MONDAY, 7)))
            return existing_df

        table.repack(
            {"/".join(Path(file).parts[-3:-1]) for file in table.read().inputFiles()},
            inject_write,
        )

    table.append(days(spark, (MONDAY, 1)))
    compact_with_concurrent_write(table.append)
    assert content(table.read()) == [(MONDAY, 1), (MONDAY, 7)]
    with pytest.raises(ConcurrentWriteError):
        compact_with_concurrent_write(table.replace)
    assert content(table.read()) == [(MONDAY, 7)]


def test_date_range_read_prunes_partitions(spark, lake, table):
    table.append(days(spark, (MONDAY, 1), (TUESDAY, 2), (None, 3)))
    df = lake.read_dates("days", TUESDAY, date(2025, 5, 5))
    assert content(df) == [(TUESDAY, 2)]
    assert {Path(file).parent.name for file in df.inputFiles()} == {
        "sale_date=2025-04-29"
    }
    with pytest.raises(ValueError, match="not stored by date"):
        lake.read_dates("stock_levels", MONDAY, TUESDAY)


def test_unused_folders_are_unreferenced_by_retained_versions(spark, table):
    table.append(days(spark, (MONDAY, 1), (TUESDAY, 2)))
    table.replace(days(spark, (TUESDAY, 20)))
    [unused_folder] = table.unused_folders()
    assert any(
        unused_folder in unquote(file) for file in table.read(version=0).inputFiles()
    )
    assert not any(unused_folder in unquote(file) for file in table.read().inputFiles())
    assert table.unused_folders(keep_versions=2) == []
