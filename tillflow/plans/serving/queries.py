"""Queries that populate the serving tables and build reports from them."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import serving
from tillflow.maintenance.compaction import compact
from tillflow.maintenance.revenue import backfill_windows, deduplicate_resent_sales
from tillflow.operators.events import parse_events_of_type, filter_valid_sales
from tillflow.operators.revenue import top_products
from tillflow.operators.rows import union_by_name
from tillflow.plans.periods import FEED_DAY_STARTS, FEED_START
from tillflow.schemas import SALE
from tillflow.sources.dataset import Dataset
from tillflow.sources.files import EARLIEST
from tillflow.sources.lake import Lake
from tillflow.sources.topic import FileTopic
from tillflow.sources.workspace import materialize, new_scratch_path
from tillflow.streaming.alerts import alert_job
from tillflow.streaming.dashboard import (
    push_job,
    read_pushed,
    read_updates,
    refresh_serving_tables,
    update_feed_job,
)
from tillflow.streaming.job import (
    AVAILABLE_NOW,
    NO_DELAY_TRIGGER,
    run_concurrently,
    running,
)
from tillflow.streaming.replay import Replay

_SECOND_FEED_DAY, _LAST_FEED_DAY = (start.date() for start in FEED_DAY_STARTS)


def report_top_products(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    """Return the top products by revenue from the topic's sales."""
    sales = filter_valid_sales(
        parse_events_of_type(
            Dataset(spark, folder).topic.read(), SALE, ["product_name", "total"]
        )
    )
    return top_products(sales, limit)


def report_alerts_by_date(
    spark: SparkSession,
    folder: str,
    start_date: date = _SECOND_FEED_DAY,
    end_date: date = _LAST_FEED_DAY,
) -> DataFrame:
    """Populate `alerts` from the topic, then return the alerts in a date range, reading only those partitions."""
    lake = Lake.scratch(spark)
    alert_job(Dataset(spark, folder).topic, lake).catch_up(EARLIEST)
    return serving.alert_report(lake, start_date, end_date)


def refresh_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Populate all five serving tables from the topic and return the dashboard's per-platform overview."""
    lake = Lake.scratch(spark)
    refresh_serving_tables(Dataset(spark, folder).topic, lake)
    return serving.platform_overview(lake)


def dashboard_update_feed(
    spark: SparkSession, folder: str, batch_starts: Sequence[datetime] = FEED_DAY_STARTS
) -> DataFrame:
    """Replay the topic in batches and return the running revenue updates sent to dashboards."""
    lake = Lake.scratch(spark)
    replay = Replay(Dataset(spark, folder).topic.read(), batch_starts)
    replay.feed(update_feed_job(replay.topic, lake))
    return read_updates(lake)


def push_dashboard_topic(
    spark: SparkSession, folder: str, batch_starts: Sequence[datetime] = FEED_DAY_STARTS
) -> DataFrame:
    """Replay the topic in batches and return the revenue, alerts and stock changes published to one output topic."""
    output_topic = FileTopic(spark, new_scratch_path(spark, "topic"))
    replay = Replay(Dataset(spark, folder).topic.read(), batch_starts)
    replay.feed(push_job(replay.topic, Lake.scratch(spark), output_topic))
    return read_pushed(output_topic)
