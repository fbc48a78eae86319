"""Revenue time series, with missing days and hours zero-filled.

Sales are pre-aggregated to one row per series and day, so window size depends on the date range, not sales volume.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.money import from_cents, to_cents
from tillflow.functions.times import (
    BUSINESS_ZONE,
    DAY,
    HOUR,
    validate_date_range,
    local_date,
    to_micros,
    utc_date,
    utc_hour,
)
from tillflow.operators.rows import drop_missing


def build_daily_series(
    df: DataFrame,
    keys: Sequence[str],
    day: Column,
    amount: Column,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Sum `amount` per key and `day` from `start_date` to `end_date` inclusive, zero-filling missing days.

    A key with rows only outside the date range still gets an all-zero series.
    """
    validate_date_range(start_date, end_date)
    sums = df.groupBy(
        *keys, F.when(day.between(start_date, end_date), day).alias("day")
    ).agg(F.sum(amount).alias("amount"))
    entry = F.when(F.col("day").isNotNull(), F.struct("day", "amount"))
    amount_maps = sums.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(entry)).alias("amounts")
    )
    date_spine = amount_maps.withColumn(
        "day", F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
    )
    return date_spine.select(
        *keys,
        "day",
        F.coalesce(F.col("amounts")[F.col("day")], F.lit(0)).alias("amount")
    )


def revenue_trend(
    sales: DataFrame, start_date: date, end_date: date, timezone: str = BUSINESS_ZONE
) -> DataFrame:
    """Compute daily revenue per platform with a 7-day moving average, week-over-week change and month-to-date total."""
    lookback_start = min(start_date - 7 * DAY, start_date.replace(day=1))
    sales = drop_missing(sales, "platform", "event_time", "total")
    daily = build_daily_series(
        sales,
        ["platform"],
        local_date("event_time", timezone),
        to_cents("total"),
        lookback_start,
        end_date,
    )
    platform_window = Window.partitionBy("platform").orderBy("day")
    month_window = Window.partitionBy("platform", F.trunc("day", "month")).orderBy(
        "day"
    )
    trend = daily.select(
        "platform",
        F.col("day").alias("sale_date"),
        from_cents("amount").alias("revenue"),
        (
            from_cents(F.sum("amount").over(platform_window.rowsBetween(-6, 0))) / 7
        ).alias("average_7d"),
        from_cents(F.col("amount") - F.lag("amount", 7).over(platform_window)).alias(
            "weekly_change"
        ),
        from_cents(F.sum("amount").over(month_window)).alias("month_to_date"),
    )
    return trend.where(F.col("sale_date") >= start_date)


def detect_hourly_anomalies(
    sales: DataFrame,
    start_date: date,
    end_date: date,
    baseline_days: int = 14,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Return UTC hours where a platform's revenue has |z-score| above `z_threshold` versus that hour on prior days."""
    sales = drop_missing(sales, "platform", "event_time", "total").withColumn(
        "hour", utc_hour("event_time")
    )
    keys = ["platform", "hour"]
    hourly = build_daily_series(
        sales,
        keys,
        utc_date("event_time"),
        to_cents("total"),
        start_date - baseline_days * DAY,
        end_date,
    )
    baseline_window = (
        Window.partitionBy(*keys).orderBy("day").rowsBetween(-baseline_days, -1)
    )
    with_baseline = hourly.withColumns(
        {
            "revenue": from_cents("amount"),
            "baseline_mean": from_cents(F.sum("amount").over(baseline_window))
            / baseline_days,
            "baseline_stddev": from_cents(
                F.stddev_samp("amount").over(baseline_window)
            ),
        }
    )
    scored = with_baseline.where(F.col("day") >= start_date).select(
        "platform",
        F.timestamp_micros(
            F.unix_date("day") * to_micros(DAY) + F.col("hour") * to_micros(HOUR)
        ).alias("hour_start"),
        "revenue",
        "baseline_mean",
        "baseline_stddev",
        F.try_divide(
            F.col("revenue") - F.col("baseline_mean"), "baseline_stddev"
        ).alias("z_score"),
    )
    return scored.where(F.abs("z_score") > z_threshold)
