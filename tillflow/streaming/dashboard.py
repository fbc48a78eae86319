"""Streaming jobs that refresh the five serving tables and publish dashboard updates."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.times import BUSINESS_ZONE
from tillflow.maintenance.revenue import roll_up_daily_sales
from tillflow.operators.alerts import ALERT_FIELDS, detect_alerts, default_rules
from tillflow.operators.events import (
    parse_events_of_type,
    parse_events,
    decode_payload,
    prefilter_by_event_type,
    filter_valid_sales,
    with_event_time,
)
from tillflow.operators.revenue import revenue_by_platform
from tillflow.operators.rows import drop_missing, union_by_name
from tillflow.operators.stock import filter_complete_readings
from tillflow.schemas import SALE, STOCK_KEY, STOCK_UPDATE
from tillflow.sources.files import EARLIEST
from tillflow.sources.lake import Lake
from tillflow.sources.tables import WriteId
from tillflow.sources.topic import Topic
from tillflow.streaming.alerts import alert_job
from tillflow.streaming.ingest import archive_job, stock_level_job
from tillflow.streaming.job import AVAILABLE_NOW, StreamJob, run_concurrently
from tillflow.streaming.revenue import revenue_job
from tillflow.streaming.state import (
    max_over_previous_batches,
    large_state_config,
    small_state_config,
)

_UPDATE_SCHEMA = "delivery int, platform string, revenue double"
_PUSH_SCHEMA = "delivery int, kind string, platform string, product_name string, warehouse string, event_id string, value double"
_ALERT_DETAILS = ("platform", "product_name", "event_id")


def refresh_serving_tables(
    topic: Topic, lake: Lake, timezone: str = BUSINESS_ZONE
) -> None:
    """Refresh all five serving tables from the topic. A failure in any of them fails the run.

    Uses the same jobs and checkpoints as standalone runs, so the two modes can be mixed.
    """
    jobs = [
        make_job(topic, lake)
        for make_job in (archive_job, revenue_job, alert_job, stock_level_job)
    ]
    run_concurrently(jobs, AVAILABLE_NOW, EARLIEST)
    roll_up_daily_sales(lake, timezone)


def update_feed_job(
    topic: Topic, lake: Lake, forward_to: Topic | None = None
) -> StreamJob:
    """Append one JSON message to `dashboard_updates` for each platform with sales in a micro-batch.

    Each message contains the platform's running revenue and the batch's 1-based `delivery` number. Writes to the
    table and to a file-backed `forward_to` topic are exactly-once. Kafka may receive duplicates after a failure.
    """
    feed = lake.table("dashboard_updates")

    def aggregate_revenue(messages: DataFrame) -> DataFrame:
        return revenue_by_platform(
            parse_events_of_type(messages, SALE, ["platform", "total"])
        )

    def write_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        message = F.to_json(
            F.struct(
                F.lit(write_id.number + 1).alias("delivery"), "platform", "revenue"
            )
        )
        feed.append(batch_df.select(message.alias("message")), write_id)
        if forward_to:
            forward_to.publish(
                batch_df.select(message.cast("binary").alias("payload")), write_id
            )

    options = {
        "output_mode": "update",
        "settings": small_state_config(lake.spark),
        "appends_to": [feed],
    }
    return StreamJob(
        "dashboard_updates", topic, lake, aggregate_revenue, write_batch, **options
    )


def read_updates(lake: Lake) -> DataFrame:
    """Read and parse all messages in the update feed."""
    return lake.read("dashboard_updates").select(
        F.inline(F.array(F.from_json("message", _UPDATE_SCHEMA)))
    )


def push_job(topic: Topic, lake: Lake, output_topic: Topic) -> StreamJob:
    """Publish one JSON message to `output_topic` for each dashboard change in a micro-batch.

    Each message contains the batch's 1-based `delivery` number, a `kind` and a `value`: a platform's running `revenue`,
    the stock level or sale total that triggered a default alert rule, or a new or changed `stock` level.
    """
    revenue_table = lake.table("platform_revenue")

    def parse_events_with_state(messages: DataFrame) -> DataFrame:
        fields = [*ALERT_FIELDS, "warehouse"]
        events = with_event_time(
            parse_events(prefilter_by_event_type(messages, SALE, STOCK_UPDATE), fields)
        )
        previous_levels = max_over_previous_batches(
            _extract_stock_readings(events), STOCK_KEY, F.col("level")
        )
        return union_by_name(events.select(*fields, "event_time"), previous_levels)

    def publish_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        batch_revenue = revenue_by_platform(filter_valid_sales(batch_df))
        revenue_table.merge(
            batch_revenue, partial(revenue_by_platform, amount="revenue"), write_id
        )
        running_revenue = revenue_table.read().join(batch_revenue, "platform", "semi")
        alerts = detect_alerts(batch_df, default_rules())
        alert_value = F.when(F.col("event_type") == SALE, F.col("total")).otherwise(
            F.col("stock_quantity")
        )
        by_key = union_by_name(
            _extract_stock_readings(batch_df), drop_missing(batch_df, "before")
        ).groupBy(*STOCK_KEY)
        level_exprs = {
            "level": F.greatest("level", "before"),
            "before": F.col("before"),
        }
        levels = by_key.agg(
            *(
                F.max(reading)["stock_quantity"].alias(name)
                for name, reading in level_exprs.items()
            )
        )
        updates = union_by_name(
            running_revenue.selectExpr(
                "'revenue' AS kind", "revenue AS value", "platform"
            ),
            alerts.select(
                F.col("alert_type").alias("kind"),
                alert_value.alias("value"),
                *_ALERT_DETAILS
            ),
            levels.where("level IS DISTINCT FROM before").selectExpr(
                "'stock' AS kind", "level AS value", *STOCK_KEY
            ),
        )
        message = F.to_json(F.struct(F.lit(write_id.number + 1).alias("delivery"), "*"))
        output_topic.publish(
            updates.select(message.cast("binary").alias("payload")), write_id
        )

    return StreamJob(
        "dashboard_push",
        topic,
        lake,
        parse_events_with_state,
        publish_batch,
        settings=large_state_config(lake.spark),
    )


def read_pushed(output_topic: Topic) -> DataFrame:
    """Read and parse all messages published by `push_job`."""
    return output_topic.read().select(
        F.inline(F.array(F.from_json(decode_payload(), _PUSH_SCHEMA)))
    )


def _extract_stock_readings(events: DataFrame) -> DataFrame:
    """Return complete stock readings with a sortable `level` struct whose maximum per key is the current reading."""
    level = F.struct(
        F.unix_micros("event_time").alias("time"),
        F.isnotnull("event_id").alias("has_id"),
        F.coalesce("event_id", F.lit("")).alias("id"),
        "stock_quantity",
    )
    return filter_complete_readings(
        events.where(F.col("event_type") == STOCK_UPDATE)
    ).select(*STOCK_KEY, level.alias("level"))
