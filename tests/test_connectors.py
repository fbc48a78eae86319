"""Tests for topics, scratch paths and the arguments passed to the Kafka and Delta connectors, which are mocked."""

from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from tests.builders import at, create_df
from tests.comparison import collect_sorted_rows
from tillflow import FileTopic, KafkaTopic, Lake
from tillflow.maintenance.compaction import compact
from tillflow.schemas import MESSAGE_COLUMNS
from tillflow.sources.tables import WriteId
from tillflow.sources.workspace import new_scratch_path

KAFKA_COLUMNS = {
    "value": "binary",
    "partition": "int",
    "offset": "bigint",
    "timestamp": "timestamp",
}


@pytest.mark.parametrize("file_format", ["text", "parquet"])
def test_file_topic_round_trips_payloads(spark, tmp_path, file_format):
    topic = FileTopic(spark, str(tmp_path / "topic"), file_format)
    payloads = [(b'{"a": 1}',), ('{"b": "é"}'.encode(),)]
    for payload in payloads:
        topic.publish(create_df(spark, {"payload": "binary"}, [payload]))
    assert topic.read().dtypes == topic.stream().dtypes == list(MESSAGE_COLUMNS.items())
    assert collect_sorted_rows(topic.read(), "payload") == payloads


def test_publish_appends_in_order_and_is_idempotent_per_write_id(spark, topic, send):
    send(b"0", b"1")
    for start_offset, write_id in [
        (2, WriteId("job", 0)),
        (2, WriteId("job", 0)),
        (12, None),
    ]:
        batch_df = spark.range(start_offset, start_offset + 10, numPartitions=3)
        topic.publish(batch_df.selectExpr("binary(string(id)) AS payload"), write_id)
        topic.publish(create_df(spark, {"payload": "binary"}, []))
    messages = [
        row[1:]
        for row in collect_sorted_rows(
            topic.read(), "broker_time", "message_id", "shard_offset", "payload"
        )
    ]
    assert messages == [(offset, offset, str(offset).encode()) for offset in range(22)]


def test_kafka_stream_passes_options_and_maps_records_to_messages(spark, monkeypatch):
    captured_options = {}
    timestamp = at("10:00")
    records_df = create_df(
        spark,
        KAFKA_COLUMNS,
        [(b"a", 0, 7, timestamp), (b"b", 1, 7, timestamp), (b"c", 0, 8, timestamp)],
    )
    monkeypatch.setattr(
        DataStreamReader,
        "options",
        lambda reader, **kwargs: captured_options.update(kwargs) or reader,
    )
    monkeypatch.setattr(DataStreamReader, "load", lambda reader: records_df)

    messages_df = KafkaTopic(
        spark, "events", "broker.example:9092", {"maxOffsetsPerTrigger": "5"}
    ).stream("latest")

    assert captured_options == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "events",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "5",
    }
    assert messages_df.dtypes == list(MESSAGE_COLUMNS.items())
    assert [
        payload
        for _, payload in collect_sorted_rows(messages_df, "message_id", "payload")
    ] == [b"a", b"b", b"c"]


def test_delta_table_passes_partition_transaction_and_version_options(
    spark, tmp_path, monkeypatch
):
    table = Lake(spark, str(tmp_path), "delta").table("sales_daily")
    df = table.read()
    mock_save = Mock()
    mock_load = Mock(return_value=df)
    monkeypatch.setattr(DataFrameWriter, "save", mock_save)
    monkeypatch.setattr(DataFrameReader, "load", mock_load)

    table.replace(df, [date(2025, 4, 28), None], WriteId("job", 4))
    table.read(version=2)

    partition_predicate = (
        "sale_date IN (CAST('2025-04-28' AS date)) OR sale_date IS NULL"
    )
    mock_save.assert_called_once_with(
        table.path,
        "delta",
        "overwrite",
        ["sale_date"],
        replaceWhere=partition_predicate,
        txnAppId="job",
        txnVersion=4,
    )
    mock_load.assert_called_once_with(table.path, "delta", versionAsOf=2)


def test_delta_compaction_runs_optimize(spark, tmp_path, monkeypatch):
    table = Lake(spark, str(tmp_path), "delta").table("alerts")
    mock_sql = Mock()
    monkeypatch.setattr(spark, "sql", mock_sql)
    compact(table)
    mock_sql.assert_called_once_with(f"OPTIMIZE delta.`{table.path}`")


def mock_cluster_session(checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = "yarn"
    return session


def test_scratch_path_uses_configured_checkpoint_dir():
    assert new_scratch_path(
        mock_cluster_session("hdfs:///shared/"), "stage"
    ).startswith("hdfs:///shared/stage-")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_cluster_session(None), "stage")
