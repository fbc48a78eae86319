"""End-to-end CLI tests, from publishing historical events to reading reports."""

import json

import pytest

from tests.builders import at, write_dataset
from tests.comparison import collect_sorted_rows
from tillflow import FileTopic, Lake
from tillflow.cli import main


@pytest.fixture
def data(spark, tmp_path):
    base_sale = {
        "platform": "alpha",
        "product_name": "desk",
        "received_at": at("12:00"),
    }
    sales = [
        {**base_sale, "event_time": at("10:00"), "total": 3500.0},
        {**base_sale, "event_time": at("10:05"), "total": 1.0},
    ]
    return write_dataset(tmp_path / "data", sales=sales)


def test_publish_stream_refresh_and_report_end_to_end(data, tmp_path, capsys):
    topic_args = ["--topic", str(tmp_path / "topic"), "--topic-format", "text"]
    lake_args = ["--lake", str(tmp_path / "lake")]

    def run_report(name):
        main(["report", name, *lake_args])
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    assert run_report("platforms") == []
    main(["publish", "--data", data, *topic_args])
    main(
        [
            "stream",
            "revenue",
            "alerts",
            *topic_args,
            *lake_args,
            "--trigger",
            "available-now",
            "--start",
            "earliest",
        ]
    )
    assert run_report("platforms") == [{"platform": "alpha", "revenue": 3500.0}]

    main(["refresh", *topic_args, *lake_args])
    assert run_report("products") == [{"product": "desk", "revenue": 3501.0}]
    row_counts = {row["table_name"]: row["row_count"] for row in run_report("tables")}
    assert row_counts == {
        "sales_realtime": 1,
        "alerts": 1,
        "sales_daily": 1,
        "stock_levels": 0,
        "raw_events": 2,
    }


def test_windows_and_thresholds_are_configurable(spark, data, tmp_path):
    topic_args = ["--topic", str(tmp_path / "topic")]
    lake = Lake(spark, str(tmp_path / "lake"))
    tuning_args = [
        "--size",
        "5 minutes",
        "--lateness",
        "0 seconds",
        "--high-ticket-above",
        "0.5",
    ]
    trigger_args = ["--trigger", "available-now", "--start", "earliest"]
    main(["publish", "--data", data, *topic_args])
    main(
        [
            "stream",
            "revenue",
            "alerts",
            *topic_args,
            "--lake",
            lake.root,
            *trigger_args,
            *tuning_args,
        ]
    )
    assert collect_sorted_rows(lake.read("sales_realtime")) == [
        ("alpha", at("10:00"), at("10:05"), 3500.0)
    ]
    assert lake.read("alerts").count() == 2


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        ("update-feed", [{"platform": "alpha", "revenue": 3501.0}]),
        (
            "dashboard-push",
            [
                {
                    "kind": "HIGH_TICKET",
                    "value": 3500.0,
                    "platform": "alpha",
                    "product_name": "desk",
                },
                {"kind": "revenue", "value": 3501.0, "platform": "alpha"},
            ],
        ),
    ],
)
def test_updates_are_forwarded_to_output_topic(spark, data, tmp_path, job, expected):
    topic_args = ["--topic", str(tmp_path / "topic")]
    output_topic = FileTopic(spark, str(tmp_path / "out"), "text")
    forward_args = ["--forward-to", output_topic.path, "--forward-format", "text"]
    main(["publish", "--data", data, *topic_args])
    main(
        [
            "stream",
            job,
            *topic_args,
            *forward_args,
            "--lake",
            str(tmp_path / "lake"),
            "--trigger",
            "available-now",
        ]
    )
    forwarded_updates = [
        json.loads(payload)
        for (payload,) in collect_sorted_rows(output_topic.read(), "payload")
    ]
    assert forwarded_updates == [{"delivery": 1, **update} for update in expected]


def test_load_compact_and_read_table(spark, data, tmp_path):
    lake_args = ["--lake", str(tmp_path / "lake")]
    output_path = str(tmp_path / "output")
    main(["load", "backfill", "--data", data, *lake_args])
    main(["compact", "sales_realtime", *lake_args])
    main(
        [
            "read",
            "sales_realtime",
            *lake_args,
            "--dates",
            "2025-04-28",
            "2025-04-28",
            "--output",
            output_path,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(output_path), "total_revenue") == [
        (1.0,),
        (3500.0,),
    ]


def test_query_command_prints_results(data, capsys):
    main(["query", "revenue_by_product", "--data", data])
    assert "3501.0" in capsys.readouterr().out


def test_backfill_on_append_only_table_exits_with_clear_error(data, tmp_path):
    with pytest.raises(SystemExit, match="append-only"):
        main(
            [
                "load",
                "backfill",
                "--data",
                data,
                "--lake",
                str(tmp_path / "lake"),
                "--append-only",
            ]
        )


def test_error_message_names_missing_option(spark, tmp_path):
    with pytest.raises(SystemExit, match="--topic"):
        main(["stream", "revenue", "--lake", str(tmp_path)])
