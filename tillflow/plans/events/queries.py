"""Queries that decode, publish, archive and compact events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.maintenance.compaction import (
    TARGET_FILE_BYTES,
    compact,
    count_files_by_partition,
)
from tillflow.maintenance.history import append_daily_arrivals, write_event_history
from tillflow.operators import events
from tillflow.operators.revenue import activity_by_date
from tillflow.operators.rows import union_by_name
from tillflow.schemas import EVENT_FIELDS, PRODUCT_VIEW, SALE
from tillflow.sources.dataset import Dataset
from tillflow.sources.lake import Lake
from tillflow.sources.topic import FileTopic
from tillflow.sources.workspace import new_scratch_path
from tillflow.streaming.ingest import archive_job


def parse_events(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every topic message into typed columns and add its event time."""
    parsed = events.parse_events(Dataset(spark, folder).topic.read())
    return events.with_event_time(parsed).select(
        "message_id", *EVENT_FIELDS, "event_time"
    )


def valid_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the topic's sales that have a total, including those with an unparseable timestamp."""
    fields = ["event_id", "timestamp", "platform", "product_name", "total"]
    sales = events.filter_valid_sales(
        events.parse_events_of_type(Dataset(spark, folder).topic.read(), SALE, fields)
    )
    return events.with_event_time(sales).select("message_id", *fields, "event_time")


def publish_events(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the full history as JSON messages that streaming jobs can replay, then parse them back."""
    topic = FileTopic(
        spark, new_scratch_path(spark, "topic"), "text", {"compression": "lz4"}
    )
    topic.publish(events.encode_events(Dataset(spark, folder).history()))
    return events.parse_events(topic.read()).select(*EVENT_FIELDS)


def raw_events_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all messages, including malformed ones, into `raw_events`."""
    lake = Lake.scratch(spark)
    archive_job(Dataset(spark, folder).topic, lake).catch_up()
    return lake.read("raw_events")


def raw_events_date_range(
    spark: SparkSession,
    folder: str,
    start_date: date = date(2025, 4, 7),
    end_date: date = date(2025, 4, 13),
) -> DataFrame:
    """Write the history partitioned by date, then summarize a date range using partition pruning."""
    lake = Lake.scratch(spark)
    write_event_history(lake, Dataset(spark, folder).history())
    return activity_by_date(lake.read_dates("event_history", start_date, end_date))


def compact_streamed_table(
    spark: SparkSession, folder: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Append views in batches by arrival day, compact the table, and count rows and files per date partition."""
    lake = Lake.scratch(spark)
    append_daily_arrivals(lake, {PRODUCT_VIEW: Dataset(spark, folder).views.read()})
    table = lake.table("event_history")
    fragmented_version = table.latest_version()
    compact(table, target_bytes)

    by_date = table.read().groupBy(F.col("event_date").alias("partition"))
    metrics = union_by_name(
        by_date.agg(
            F.count("*").alias("row_count"),
            F.count_distinct("event_id").alias("distinct_events"),
        ),
        count_files_by_partition(table, fragmented_version).withColumnRenamed(
            "files", "files_before"
        ),
        count_files_by_partition(table).withColumnRenamed("files", "files_after"),
    )
    metrics_by_date = metrics.groupBy(F.col("partition").alias("event_date"))
    return metrics_by_date.agg(
        *(F.sum(name).alias(name) for name in metrics.columns[1:])
    )
