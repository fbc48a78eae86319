"""Serving-layer queries for dashboard backends. Results are DataFrames; callers collect the small ones."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.money import sum_money
from tillflow.operators.revenue import revenue_by_platform, top_products
from tillflow.operators.rows import union_by_name
from tillflow.schemas import SALE
from tillflow.sources.lake import Lake
from tillflow.sources.layouts import SERVING_LAYOUTS

_OVERVIEW_COUNTS = {
    "message_count": "raw_events",
    "alert_count": "alerts",
    "stock_rows": "stock_levels",
    "closed_windows": "sales_realtime",
    "sale_days": "sales_daily",
}


def read_sales_realtime(lake: Lake) -> DataFrame:
    """Read revenue per platform and closed one-minute window."""
    return lake.read("sales_realtime")


def read_alerts(lake: Lake) -> DataFrame:
    """Read all alerts raised so far."""
    return lake.read("alerts")


def read_stock_levels(lake: Lake) -> DataFrame:
    """Read the current stock level per product and warehouse."""
    return lake.read("stock_levels").drop("event_id")


def platform_report(lake: Lake) -> DataFrame:
    """Return each platform's revenue across all closed windows, ordered by platform name."""
    return revenue_by_platform(read_sales_realtime(lake), "total_revenue")


def product_report(lake: Lake, limit: int = 10) -> DataFrame:
    """Return the top products by revenue from `raw_events`, where the payload fields are already parsed."""
    return top_products(
        lake.read("raw_events").where(F.col("event_type") == SALE), limit
    )


def alert_report(lake: Lake, start_date: date, end_date: date) -> DataFrame:
    """Return alerts whose UTC event date is in the inclusive range, reading only those partitions."""
    partitioning = lake.table("alerts").layout.partitioning
    return lake.read_dates("alerts", start_date, end_date).select(
        partitioning.value().alias(partitioning.name), "*"
    )


def summarize_live_tables(windows: DataFrame, alerts: DataFrame) -> DataFrame:
    """Compute window count, revenue and alert count per platform from snapshots of `sales_realtime` and `alerts`."""
    by_platform = union_by_name(windows, alerts).groupBy("platform")
    return by_platform.agg(
        F.count("window_start").alias("window_count"),
        F.coalesce(sum_money("total_revenue"), F.lit(0.0)).alias("revenue"),
        F.count("alert_type").alias("alert_count"),
    )


def count_table_rows(lake: Lake) -> DataFrame:
    """Count the rows in each serving table."""
    row_counts = (
        lake.read(name).agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name in SERVING_LAYOUTS
    )
    return union_by_name(*row_counts)


def platform_overview(lake: Lake) -> DataFrame:
    """Return each platform's revenue and its row count in each serving table."""
    combined_df = union_by_name(
        *(
            lake.read(name).withColumn("table", F.lit(name))
            for name in _OVERVIEW_COUNTS.values()
        )
    )
    daily_revenue = F.when(
        F.col("table") == "sales_daily", F.col("total_revenue")
    ).otherwise(0)
    return combined_df.groupBy("platform").agg(
        *(
            F.count_if(F.col("table") == name).alias(count_column)
            for count_column, name in _OVERVIEW_COUNTS.items()
        ),
        sum_money(daily_revenue).alias("revenue"),
    )


@dataclass(frozen=True)
class Snapshot:
    """The revenue and alert tables, each pinned to the batches committed when the snapshot was taken.

    Reads from one snapshot stay consistent for its whole lifetime, even while jobs append to the tables.
    """

    windows: DataFrame
    alerts: DataFrame

    @classmethod
    def of(cls, lake: Lake) -> Snapshot:
        return cls(read_sales_realtime(lake), read_alerts(lake))

    def platform_report(self) -> DataFrame:
        return revenue_by_platform(self.windows, "total_revenue")

    def page(self) -> DataFrame:
        """Union the platform report and the alerts, with a `section` column identifying each row's source."""
        sections = {"revenue": self.platform_report(), "alerts": self.alerts}
        return union_by_name(
            *(
                df.select(F.lit(name).alias("section"), "*")
                for name, df in sections.items()
            )
        )
