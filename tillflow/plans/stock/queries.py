"""Stock level queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.maintenance.stock import upsert_stock_readings, write_stock_snapshots
from tillflow.operators import stock
from tillflow.plans.periods import FEED_START, FIRST_DAY, LAST_DAY, LAST_WEEK_START
from tillflow.serving import read_stock_levels
from tillflow.sources.dataset import Dataset
from tillflow.sources.lake import Lake
from tillflow.streaming.ingest import stock_level_job


def stock_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest stock level per product and warehouse from the stock history."""
    return stock.stock_levels(Dataset(spark, folder).stock.read()).drop("event_id")


def stock_levels_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Load `stock_levels` from history, then upsert the topic's stock updates."""
    dataset = Dataset(spark, folder)
    lake = Lake.scratch(spark)
    upsert_stock_readings(lake, dataset.stock.read())
    stock_level_job(dataset.topic, lake).catch_up()
    return read_stock_levels(lake)


def stock_levels_version_diff(
    spark: SparkSession, folder: str, cutoff: datetime = LAST_WEEK_START
) -> DataFrame:
    """Load `stock_levels` in two batches, split by arrival time at `cutoff`, and diff the two table versions."""
    readings = Dataset(spark, folder).stock.read()
    lake = Lake.scratch(spark)
    upsert_stock_readings(lake, readings.where(F.col("received_at") < cutoff))
    upsert_stock_readings(lake, readings.where(F.col("received_at") >= cutoff))
    return stock.diff_stock_levels(
        lake.read("stock_levels", version=0), lake.read("stock_levels", version=1)
    )


def daily_stock_snapshot(
    spark: SparkSession,
    folder: str,
    start_date: date = FIRST_DAY,
    end_date: date = LAST_DAY,
) -> DataFrame:
    """Write the closing stock level per product and warehouse for each day in a date range."""
    lake = Lake.scratch(spark)
    write_stock_snapshots(
        lake, Dataset(spark, folder).stock.read(), start_date, end_date
    )
    return lake.read("stock_snapshots")


def active_low_stock_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active stock shortages and their durations."""
    return stock.active_shortages(Dataset(spark, folder).stock.read())


def oversold_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales whose quantity exceeds the stock last reported by the platform's warehouses."""
    dataset = Dataset(spark, folder)
    return stock.oversold_sales(dataset.sales.read(), dataset.stock.read())


def stock_days_of_cover(
    spark: SparkSession, folder: str, as_of: datetime = FEED_START
) -> DataFrame:
    """Estimate how many days current stock will last at the recent sales rate."""
    dataset = Dataset(spark, folder)
    return stock.days_of_cover(dataset.stock.read(), dataset.sales.read(), as_of)


def stockout_lost_views(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stockout periods per product and platform, with the views during each period."""
    dataset = Dataset(spark, folder)
    return stock.stockout_views(dataset.stock.read(), dataset.views.read())
