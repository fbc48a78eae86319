"""Tests that micro-batch writes scale with the batch's keys and reads skip unrelated date partitions at any table size."""

from datetime import timedelta

import pytest

from tests.builders import (
    SALE_COLUMNS,
    VIEW_COLUMNS,
    add_parquet_file,
    at,
    make_sale_payload,
    make_stock_payload,
    write_dataset,
)
from tests.comparison import collect_sorted_rows
from tillflow import Dataset
from tillflow.sources.versioned import VersionedTable
from tillflow.streaming import alerts, audience, ingest
from tillflow.streaming.job import AVAILABLE_NOW

DAYS = ("2025-04-27", "2025-04-28", "2025-04-29")


@pytest.fixture
def cost_of(spark, monkeypatch):
    """Return a function that runs a job and reports rows written per table, partitions read and state rows updated."""
    original_write = VersionedTable._write
    original_read = VersionedTable._rows

    def measure_job(job):
        rows_written, partitions_read = {}, set()

        def track_write(table, *args):
            output_dirs = original_write(table, *args)
            row_counts = (
                spark.read.parquet(f"{table.path}/{output_dir}").count()
                for output_dir in output_dirs
            )
            rows_written[table.path.rpartition("/")[2]] = sum(row_counts)
            return output_dirs

        def track_read(table, *args):
            df = original_read(table, *args)
            partitions_read.update(
                file.split("/")[-2].partition("=")[2] for file in df.inputFiles()
            )
            return df

        with monkeypatch.context() as patch:
            patch.setattr(VersionedTable, "_write", track_write)
            patch.setattr(VersionedTable, "_rows", track_read)
            query = job.start(AVAILABLE_NOW)
            query.awaitTermination()
        return (
            rows_written,
            partitions_read,
            sum(
                operator.numRowsUpdated
                for operator in query.lastProgress.stateOperators
            ),
        )

    return measure_job


def touch(customer_index, event_time, product_name="desk"):
    key_fields = {
        "customer_id": f"c{customer_index}",
        "platform": "alpha",
        "product_name": product_name,
    }
    return {**key_fields, "event_time": event_time, "total": 1.0}


@pytest.fixture
def visited(spark, tmp_path):
    views = [
        touch(customer_index, at(f"{day} 12:00"))
        for day in DAYS
        for customer_index in range(500)
    ]
    return Dataset(spark, write_dataset(tmp_path / "data", views=views))


@pytest.mark.parametrize(
    ("make_job", "updates"),
    [(ingest.stock_level_job, 0), (alerts.stock_transition_job, 100)],
)
def test_stock_batch_writes_one_row_per_update_without_table_reads(
    topic, send, lake, cost_of, make_job, updates
):
    job = make_job(topic, lake)
    send(*(make_stock_payload("10:00", 50, f"product{i}") for i in range(3000)))
    job.catch_up()
    send(*(make_stock_payload("11:00", 5, f"product{i}") for i in range(100)))
    assert cost_of(job) == ({job.name: 100}, set(), updates)
    assert lake.read(job.name).where("stock_quantity = 5").count() == 100


def test_late_sale_updates_one_view_outcome(visited, lake, cost_of):
    job = audience.view_outcome_job(visited.views, visited.sales, lake)
    job.catch_up()
    add_parquet_file(visited.sales.path, SALE_COLUMNS, [touch(7, at("12:30"))])
    assert cost_of(job) == (
        {"view_outcomes": 2, "product_touches": 1},
        {"2025-04-28"},
        0,
    )
    assert lake.read("view_outcomes").selectExpr(
        "count(*)", "count(bought_at)"
    ).first() == (1500, 1)


def test_late_view_updates_one_visit(visited, lake, cost_of):
    job = audience.visit_job(visited.views, lake)
    job.catch_up()
    add_parquet_file(visited.views.path, VIEW_COLUMNS, [touch(7, at("12:30"))])
    assert cost_of(job) == ({"customer_visits": 2, "visit_views": 1}, {"2025-04-28"}, 0)
    assert lake.read("customer_visits").selectExpr(
        "count(*)", "sum(view_count)"
    ).first() == (1500, 1501)


def test_late_view_recomputes_entire_multi_day_visit(spark, tmp_path, lake):
    event_times = [
        at("2025-04-27 00:00") + step * timedelta(minutes=30) for step in range(140)
    ]
    views = Dataset(
        spark,
        write_dataset(
            tmp_path / "data",
            views=[touch(0, event_time) for event_time in event_times],
        ),
    ).views
    audience.visit_job(views, lake).catch_up()
    add_parquet_file(views.path, VIEW_COLUMNS, [touch(0, at("12:10"), "lamp")])
    audience.visit_job(views, lake).catch_up()
    assert collect_sorted_rows(lake.read("customer_visits")) == [
        ("c0", "alpha", event_times[0], event_times[-1], 141, 2)
    ]


def test_late_purchase_adds_one_velocity_alert(topic, send, lake, cost_of):
    job = alerts.purchase_velocity_job(topic, lake)
    event_times = [f"{day} 12:0{minute}" for day in DAYS for minute in range(3)]
    send(
        *(
            make_sale_payload(event_time, 2000, customer_id=f"c{i}")
            for event_time in event_times
            for i in range(100)
        )
    )
    job.catch_up()
    send(make_sale_payload("12:05", 1, customer_id="c7"))
    assert cost_of(job) == (
        {"velocity_alerts": 1, "customer_purchases": 1},
        {"2025-04-28"},
        0,
    )
