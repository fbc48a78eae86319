"""Test streaming job watermarks, starting offsets, restarts and failure recovery."""

import json
import random
from dataclasses import replace
from datetime import date

import pytest

from tests.builders import (
    VIEW_COLUMNS,
    add_parquet_file,
    at,
    make_sale_payload,
    make_stock_payload,
    write_dataset,
)
from tests.comparison import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tillflow import Dataset, FileTopic, serving
from tillflow.maintenance.quarantine import reprocess_quarantined_messages
from tillflow.operators.events import encode_events
from tillflow.operators.revenue import top_products
from tillflow.operators.stock import stock_levels
from tillflow.plans.registry import discover_queries
from tillflow.sources.files import EARLIEST
from tillflow.sources.versioned import VersionedTable
from tillflow.streaming import alerts, audience, dashboard, ingest
from tillflow.streaming.job import AVAILABLE_NOW, StreamJob


@pytest.fixture(params=["sink", "versioned"])
def any_lake(request, lake):
    return replace(lake, versioned=request.param == "versioned")


def read_revenue_windows(lake):
    return collect_sorted_rows(
        lake.read("sales_realtime"), "window_start", "total_revenue"
    )


def inject_commit_failure(monkeypatch, table_name):
    """Make writes to the given table fail after the data files are written but before the commit."""
    original_publish = VersionedTable._publish

    def publish_or_fail(table, *args):
        if table.path.endswith(f"/{table_name}"):
            raise OSError("storage went away")
        original_publish(table, *args)

    monkeypatch.setattr(VersionedTable, "_publish", publish_or_fail)


@pytest.mark.parametrize(
    ("backlog", "position", "expected"),
    [(True, None, ["new"]), (False, None, ["new"]), (True, EARLIEST, ["new", "old"])],
    ids=["at the end", "on an empty topic", "at the beginning"],
)
def test_starting_offset_applies_only_to_first_run(
    topic, send, lake, backlog, position, expected
):
    if backlog:
        send(make_sale_payload("10:00", 4000, event_id="old"))
    alerts.alert_job(topic, lake).catch_up(position)
    send(make_sale_payload("09:00", 4000, event_id="new"))
    for _ in range(2):
        alerts.alert_job(topic, lake).catch_up()
    assert collect_sorted_rows(serving.read_alerts(lake), "event_id") == [
        (event_id,) for event_id in expected
    ]


def test_job_compacts_tables_at_configured_interval(topic, send, lake):
    job = replace(ingest.stock_level_job(topic, lake), compact_every=3)
    row_counts = []
    for minute in range(4):
        send(make_stock_payload(f"10:0{minute}", minute))
        job.catch_up()
        row_counts.append(lake.table("stock_levels").read().count())
    assert row_counts == [1, 2, 1, 2] and collect_sorted_rows(
        lake.read("stock_levels"), "stock_quantity"
    ) == [(3,)]


@pytest.mark.parametrize("file_format", ["parquet", "text"])
def test_stock_transitions_are_independent_of_input_partitioning(
    spark, tmp_path, awkward, lake, file_format
):
    results = []
    for num_partitions in (1, 5):
        topic = FileTopic(spark, str(tmp_path / f"topic{num_partitions}"), file_format)
        isolated_lake = replace(lake, root=f"{lake.root}{num_partitions}")
        history = {
            event_type: df.repartition(num_partitions)
            for event_type, df in Dataset(spark, awkward).history().items()
        }
        topic.publish(encode_events(history, in_order=True))
        alerts.stock_transition_job(topic, isolated_lake).catch_up()
        results.append(
            collect_sorted_rows(isolated_lake.read("stock_transition_alerts"))
        )
    assert results[0] and results[0] == results[1]


def crash():
    raise OSError("lost before the checkpoint was written")


def test_retried_push_delivers_updates_exactly_once(spark, tmp_path, topic, send, lake):
    output_topic = FileTopic(spark, str(tmp_path / "pushed"))
    job = dashboard.push_job(topic, lake, output_topic)
    send(
        make_sale_payload("10:00", 1.5),
        make_stock_payload("10:00", 50),
        make_stock_payload("10:00", 20, "lamp"),
    )
    job.catch_up()
    stock_payloads = (
        make_stock_payload("10:01", 50),
        make_stock_payload("10:01", 30, "lamp"),
        make_stock_payload("09:00", 9),
    )
    send(make_sale_payload("10:01", 3), *stock_payloads)
    with pytest.raises(Exception, match="lost before the checkpoint"):
        job.start(AVAILABLE_NOW, after_batch=crash).awaitTermination()
    job.catch_up()
    assert collect_sorted_rows(
        dashboard.read_pushed(output_topic), "delivery", "kind", "value"
    ) == [
        *[(1, "revenue", 1.5), (1, "stock", 20.0), (1, "stock", 50.0)],
        *[(2, "LOW_STOCK", 9.0), (2, "revenue", 4.5), (2, "stock", 30.0)],
    ]
    send(make_stock_payload("09:30", 70, "lamp"))
    job.catch_up()
    messages = collect_sorted_rows(
        output_topic.read(), "broker_time", "message_id", "payload"
    )
    deliveries = [
        (message_id, json.loads(payload)["delivery"])
        for _, message_id, payload in messages
    ]
    assert deliveries == list(enumerate([1, 1, 1, 2, 2, 2]))


def test_interrupted_quarantine_reprocessing_resumes_without_duplicates(
    topic, send, lake, monkeypatch
):
    sale = make_sale_payload(
        "10:00", "12.5", event_id="a", product_name="desk", region="north"
    )
    send(sale, sale, b"not json")
    ingest.validation_job(topic, lake).catch_up()
    with monkeypatch.context() as patched, pytest.raises(
        OSError, match="storage went away"
    ):
        inject_commit_failure(patched, "quarantine")
        reprocess_quarantined_messages(lake)
    assert [reprocess_quarantined_messages(lake).count() for _ in range(2)] == [3, 1]
    accepted = collect_sorted_rows(
        lake.read("accepted_events"), "message_id", "total", "region"
    )
    assert accepted == [(0, 12.5, "north"), (1, 12.5, "north")]
    assert collect_sorted_rows(lake.read("quarantine"), "payload", "reason") == [
        (b"not json", "unreadable")
    ]


def test_update_feed_retry_is_idempotent(spark, tmp_path, topic, send, lake):
    send(make_sale_payload("10:00", 1.5), make_sale_payload("10:00", 2, "beta"))
    with pytest.raises(Exception, match="lost before the checkpoint"):
        dashboard.update_feed_job(topic, lake).start(
            AVAILABLE_NOW, after_batch=crash
        ).awaitTermination()
    send(make_sale_payload("10:01", 3))
    output_topic = FileTopic(spark, str(tmp_path / "pushed"), "text")
    dashboard.update_feed_job(topic, lake, forward_to=output_topic).catch_up()

    expected = [(1, "alpha", 1.5), (1, "beta", 2.0), (2, "alpha", 4.5)]
    assert collect_sorted_rows(dashboard.read_updates(lake)) == expected
    assert [
        tuple(json.loads(payload).values())
        for (payload,) in collect_sorted_rows(output_topic.read(), "payload")
    ] == expected


def test_refresh_propagates_table_failure_and_completes_on_rerun(
    spark, awkward, lake, monkeypatch
):
    topic = Dataset(spark, awkward).topic
    with monkeypatch.context() as patched, pytest.raises(
        Exception, match="storage went away"
    ):
        inject_commit_failure(patched, "stock_levels")
        dashboard.refresh_serving_tables(topic, lake)
    assert not spark.streams.active
    for _ in range(2):
        dashboard.refresh_serving_tables(topic, lake)
    assert_matches_sql(
        serving.platform_overview(lake),
        discover_queries()["refresh_all_tables"],
        awkward,
    )
    assert_matches_sql(
        serving.product_report(lake), discover_queries()["report_top_products"], awkward
    )


def test_messages_are_accepted_or_quarantined_exactly_once_after_failure(
    spark, awkward, lake, monkeypatch
):
    topic = Dataset(spark, awkward).topic
    with monkeypatch.context() as patched, pytest.raises(
        Exception, match="storage went away"
    ):
        inject_commit_failure(patched, "quarantine")
        ingest.validation_job(topic, lake).catch_up()
    ingest.validation_job(topic, lake).catch_up()
    written_ids = [
        row
        for name in ("accepted_events", "quarantine")
        for row in collect_sorted_rows(lake.read(name), "message_id")
    ]
    assert sorted(written_ids) == collect_sorted_rows(topic.read(), "message_id")


def test_late_arriving_view_merges_visits_across_midnight(spark, tmp_path, lake):
    def make_view(time, product):
        return {
            "customer_id": "c",
            "platform": "alpha",
            "event_time": at(time),
            "product_name": product,
        }

    data_dir = write_dataset(
        tmp_path,
        views=[make_view("2025-04-27 23:30", "desk"), make_view("00:30", "lamp")],
    )
    views = Dataset(spark, data_dir).views
    audience.visit_job(views, lake).catch_up()
    assert lake.read("customer_visits").count() == 2
    add_parquet_file(views.path, VIEW_COLUMNS, [make_view("00:00", "desk")])
    audience.visit_job(views, lake).catch_up()
    assert collect_sorted_rows(lake.read("customer_visits")) == [
        ("c", "alpha", at("2025-04-27 23:30"), at("00:30"), 3, 2)
    ]


@pytest.mark.parametrize("make_job", [alerts.purchase_velocity_job])
def test_jobs_handle_min_and_max_sentinel_timestamps(topic, send, lake, make_job):
    sentinel_times = ["0001-01-01T00:00:00+01:00", "9999-12-31T23:59:59-01:00"]
    job = make_job(topic, lake)
    for totals in ([2000, 2001], [2002]):
        send(
            *(
                make_sale_payload(time, total, customer_id="c", product_name="desk")
                for time in sentinel_times
                for total in totals
            )
        )
        job.catch_up()
    output_df = lake.read(job.name)
    [amount_column] = [
        name for name, data_type in output_df.dtypes if data_type == "double"
    ]
    assert collect_sorted_rows(output_df.select(amount_column)) == [(6003.0,)] * 2


def test_streaming_top_products_and_stock_levels_match_batch(spark, awkward, lake):
    dataset = Dataset(spark, awkward)
    latest_batches = {}

    def make_batch_collector(name):
        return lambda batch_df, _: latest_batches.update({name: batch_df.toArrow()})

    StreamJob(
        "top",
        dataset.sales,
        lake,
        top_products,
        make_batch_collector("top"),
        output_mode="complete",
    ).catch_up()
    StreamJob(
        "levels",
        dataset.stock,
        lake,
        stock_levels,
        make_batch_collector("levels"),
        output_mode="update",
    ).catch_up()
    assert_same_rows(latest_batches["top"], top_products(dataset.sales.read()))
    assert_same_rows(latest_batches["levels"], stock_levels(dataset.stock.read()))
