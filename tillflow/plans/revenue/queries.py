"""Batch queries that compute, store and reconcile revenue."""

from collections.abc import Sequence
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.times import BUSINESS_ZONE
from tillflow.maintenance.revenue import (
    filter_on_time_sales,
    backfill_windows,
    merge_daily_load,
    repair_windows,
    roll_up_daily_sales,
)
from tillflow.operators import pricing, revenue, sketches, trends
from tillflow.operators.events import parse_timestamped_sales
from tillflow.plans.periods import FEED_START, FIRST_DAY, LAST_DAY, WEEK
from tillflow.sources.dataset import Dataset
from tillflow.sources.lake import Lake

_WEEKLY_LOAD_STARTS = tuple(FEED_START - weeks * WEEK for weeks in (3, 2, 1))


def windowed_revenue(
    spark: SparkSession, folder: str, size: str = revenue.WINDOW_SIZE
) -> DataFrame:
    """Aggregate revenue per platform and window over the whole topic in one batch, including the latest windows."""
    sales = parse_timestamped_sales(Dataset(spark, folder).topic.read(), "platform")
    return revenue.windowed_revenue(sales, size=size).drop("sale_count")


def revenue_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue per platform over the full sales history."""
    return revenue.revenue_by_platform(Dataset(spark, folder).sales.read())


def revenue_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue per product over the full sales history."""
    return revenue.revenue_by_product(Dataset(spark, folder).sales.read())


def sales_daily_incremental_merge(
    spark: SparkSession,
    folder: str,
    load_starts: Sequence[datetime] = _WEEKLY_LOAD_STARTS,
    zone: str = BUSINESS_ZONE,
) -> DataFrame:
    """Merge sales into `sales_daily` incrementally by arrival time, so late-arriving sales update earlier days."""
    sales = Dataset(spark, folder).sales.read()
    lake = Lake.scratch(spark)
    for load_id, (start, end) in enumerate(
        pairwise([None, *load_starts, None]), start=1
    ):
        new_sales = sales.where(F.col("received_at") >= start) if start else sales
        merge_daily_load(
            lake,
            new_sales.where(F.col("received_at") < end) if end else new_sales,
            load_id,
            zone,
        )
    return lake.read("sales_daily")


def sales_realtime_backfill(
    spark: SparkSession, folder: str, size: str = revenue.WINDOW_SIZE
) -> DataFrame:
    """Backfill `sales_realtime` from the sales history."""
    lake = Lake.scratch(spark)
    backfill_windows(lake, Dataset(spark, folder).sales.read(), size=size)
    return lake.read("sales_realtime")


def sales_realtime_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill revenue from on-time sales, reconcile it with the full history and return the corrections."""
    sales = Dataset(spark, folder).sales.read()
    lake = Lake.scratch(spark)
    backfill_windows(lake, filter_on_time_sales(sales))
    return repair_windows(lake, sales)


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue by every combination of platform, region and payment method, with subtotals."""
    return revenue.revenue_cube(Dataset(spark, folder).sales.read())


def daily_revenue_trend(
    spark: SparkSession,
    folder: str,
    start_date: date = FIRST_DAY,
    end_date: date = LAST_DAY,
    zone: str = BUSINESS_ZONE,
) -> DataFrame:
    """Compute gap-filled daily revenue per platform, with moving average, weekly change and month-to-date total."""
    return trends.revenue_trend(
        Dataset(spark, folder).sales.read(), start_date, end_date, zone
    )


def revenue_anomaly_alerts(
    spark: SparkSession,
    folder: str,
    start_date: date = FIRST_DAY + 2 * WEEK,
    end_date: date = LAST_DAY,
) -> DataFrame:
    """Detect hours in which a platform's revenue deviates sharply from its baseline for that time of day."""
    return trends.detect_hourly_anomalies(
        Dataset(spark, folder).sales.read(), start_date, end_date
    )


def high_ticket_threshold_review(spark: SparkSession, folder: str) -> DataFrame:
    """Compare exact sale amount percentiles per platform with the sales flagged by the high-ticket rule."""
    return pricing.ticket_percentiles(Dataset(spark, folder).sales.read())


def approx_ticket_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate sale amount percentiles per region and week in a single pass."""
    return sketches.ticket_quantiles(Dataset(spark, folder).sales.read())
