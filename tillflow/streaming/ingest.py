"""Streaming jobs that ingest messages and stock levels from the event topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.maintenance.stock import upsert_stock_readings
from tillflow.operators.events import archive_events, parse_timestamped_events
from tillflow.operators.quality import validate_messages
from tillflow.schemas import STOCK_KEY, STOCK_UPDATE
from tillflow.sources.lake import Lake
from tillflow.sources.tables import WriteId
from tillflow.sources.topic import Topic
from tillflow.streaming.job import StreamJob


def archive_job(topic: Topic, lake: Lake) -> StreamJob:
    """Append every message to `raw_events`, partitioned by event date. Undated messages get their own partition."""
    return StreamJob(
        "raw_events", topic, lake, archive_events, lake.table("raw_events")
    )


def validation_job(topic: Topic, lake: Lake) -> StreamJob:
    """Route valid messages to `accepted_events` and invalid ones to `quarantine`, with their payload and a reason."""
    accepted = lake.table("accepted_events")
    quarantine = lake.table("quarantine")

    def validate(messages: DataFrame) -> DataFrame:
        return validate_messages(messages).withColumn(
            "payload", F.when(F.isnotnull("reason"), F.col("payload"))
        )

    def write_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        accepted.append(batch_df.where(F.isnull("reason")), write_id)
        quarantine.append(batch_df.where(F.isnotnull("reason")), write_id)

    return StreamJob(
        "quarantine",
        topic,
        lake,
        validate,
        write_batch,
        appends_to=[accepted, quarantine],
    )


def stock_level_job(topic: Topic, lake: Lake) -> StreamJob:
    """Upsert the topic's stock updates into `stock_levels`, writing one row per key in each micro-batch."""
    fields = [*STOCK_KEY, "stock_quantity", "event_id"]

    def parse_readings(messages: DataFrame) -> DataFrame:
        return parse_timestamped_events(messages, STOCK_UPDATE, fields).select(
            *fields, "event_time"
        )

    def write_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        upsert_stock_readings(lake, batch_df, write_id)

    return StreamJob(
        "stock_levels",
        topic,
        lake,
        parse_readings,
        write_batch,
        appends_to=[lake.table("stock_levels")],
    )
