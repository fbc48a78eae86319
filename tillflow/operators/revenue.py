"""Revenue aggregations by window, day, platform and product."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.money import from_cents, sum_money, to_cents
from tillflow.functions.times import BUSINESS_ZONE, local_date
from tillflow.operators.rows import drop_missing

# Window duration and watermark delay (allowed lateness) for streaming revenue.
WINDOW_SIZE = "1 minute"
LATENESS = "2 minutes"

_CUBE_DIMENSIONS = ("platform", "region", "payment_method")


def windowed_revenue(
    sales: DataFrame,
    keys: Sequence[str] = ("platform",),
    size: str = WINDOW_SIZE,
    slide: str | None = None,
    lateness: str = LATENESS,
) -> DataFrame:
    """Aggregate revenue and sale count per key and event-time window. Set `slide` for sliding windows.

    In streaming mode, a window closes once the watermark (the latest event time across all keys minus `lateness`)
    reaches its end, and sales arriving later are dropped. In batch mode, all windows are returned.
    """
    return (
        drop_missing(sales, "event_time", "total")
        .withWatermark("event_time", lateness)
        .groupBy(*keys, F.window("event_time", size, slide))
        .agg(
            sum_money("total").alias("total_revenue"), F.count("*").alias("sale_count")
        )
        .select(
            *keys,
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "total_revenue",
            "sale_count",
        )
    )


def daily_revenue(windows: DataFrame, time_zone: str = BUSINESS_ZONE) -> DataFrame:
    """Roll up non-overlapping windows to revenue per platform and calendar day in `time_zone`."""
    by_day = windows.groupBy(
        "platform", local_date("window_start", time_zone).alias("sale_date")
    )
    return by_day.agg(sum_money("total_revenue").alias("total_revenue"))


def add_up_days(days: DataFrame) -> DataFrame:
    """Sum revenue and sale counts per platform and `sale_date`, keeping the maximum `last_load`."""
    return days.groupBy("platform", "sale_date").agg(
        sum_money("total_revenue").alias("total_revenue"),
        F.sum("sale_count").alias("sale_count"),
        F.max("last_load").alias("last_load"),
    )


def revenue_by_platform(sales: DataFrame, amount: str = "total") -> DataFrame:
    """Sum revenue per non-null platform from sales or stored windows. Batch results are sorted by platform."""
    report = (
        drop_missing(sales, "platform", amount)
        .groupBy("platform")
        .agg(sum_money(amount).alias("revenue"))
    )
    return report if report.isStreaming else report.orderBy("platform")


def revenue_by_product(sales: DataFrame) -> DataFrame:
    """Sum revenue per non-null product across all platforms."""
    by_product = drop_missing(sales, "product_name", "total").groupBy(
        F.col("product_name").alias("product")
    )
    return by_product.agg(sum_money("total").alias("revenue"))


def top_products(sales: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top products by descending revenue, breaking ties by ascending product name."""
    if limit < 0:
        raise ValueError(f"limit must not be negative, got {limit}")
    return revenue_by_product(sales).orderBy(F.desc("revenue"), "product").limit(limit)


def revenue_cube(
    sales: DataFrame, dimensions: Sequence[str] = _CUBE_DIMENSIONS
) -> DataFrame:
    """Aggregate revenue, sale count and distinct customers for every subset of `dimensions`.

    `rolled_up` is the grouping ID: one bit per dimension, most significant first, set when null means "all values".
    """
    # The cube duplicates each row per grouping set, so pre-aggregate to one row per dimension combination and customer.
    customer_totals = (
        drop_missing(sales, "total")
        .groupBy(*dimensions, "customer_id")
        .agg(F.sum(to_cents("total")).alias("cents"), F.count("*").alias("sales"))
    )
    cube = customer_totals.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        from_cents(F.sum("cents")).alias("revenue"),
        F.sum("sales").alias("sale_count"),
        F.count_distinct("customer_id").alias("customer_count"),
    )
    average_ticket = (F.col("revenue") / F.col("sale_count")).alias("average_ticket")
    return cube.select(
        "rolled_up",
        *dimensions,
        "revenue",
        "sale_count",
        "customer_count",
        average_ticket,
    )


def activity_by_date(events: DataFrame) -> DataFrame:
    """Aggregate event count and revenue per date, event type and platform. Revenue is null if no event has a total."""
    return events.groupBy("event_date", "event_type", "platform").agg(
        F.count("*").alias("event_count"), sum_money("total").alias("revenue")
    )
