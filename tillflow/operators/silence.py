"""Detect gaps during which a platform sent no messages."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.times import (
    to_micros,
    micros_between,
    period_start,
    shift_timestamp,
)
from tillflow.operators.rows import drop_missing

SILENCE_THRESHOLD = timedelta(minutes=30)


def aggregate_heartbeats(
    messages: DataFrame, pause: timedelta = SILENCE_THRESHOLD
) -> DataFrame:
    """Return the first and last `broker_time` per `platform` and tumbling window of length `pause`.

    A gap longer than `pause` cannot fit in one window, so a few rows per day capture every silence at any volume.
    """
    by_period = messages.groupBy(
        "platform", period_start("broker_time", pause).alias("period")
    )
    return by_period.agg(
        F.min("broker_time").alias("first_seen"),
        F.max("broker_time").alias("last_seen"),
    ).drop("period")


def active_stretches(
    heartbeats: DataFrame, pause: timedelta = SILENCE_THRESHOLD
) -> DataFrame:
    """Merge heartbeats or previously merged intervals at most `pause` apart. A platform with n gaps gets n + 1 rows."""
    window = Window.partitionBy("platform").orderBy("first_seen")
    merge_cutoff = shift_timestamp(
        F.max("last_seen").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        pause,
    )
    with_interval_starts = heartbeats.withColumn(
        "opening",
        F.when(F.col("first_seen") <= merge_cutoff, None).otherwise(
            F.col("first_seen")
        ),
    )
    by_interval = with_interval_starts.withColumn(
        "first_seen", F.max("opening").over(window)
    ).groupBy("platform", "first_seen")
    return by_interval.agg(F.max("last_seen").alias("last_seen"))


def detect_silences(
    heartbeats: DataFrame, pause: timedelta = SILENCE_THRESHOLD
) -> DataFrame:
    """Return gaps longer than `pause`. Ongoing gaps are measured up to the latest message from any producer."""
    latest_broker_time = heartbeats.agg(F.max("last_seen")).scalar()
    gaps = drop_missing(heartbeats, "platform").select(
        "platform",
        F.col("last_seen").alias("silent_from"),
        F.lead("first_seen")
        .over(Window.partitionBy("platform").orderBy("first_seen"))
        .alias("resumed_at"),
    )
    gaps_with_duration = gaps.withColumn(
        "length",
        micros_between("silent_from", F.coalesce("resumed_at", latest_broker_time)),
    )
    silent_seconds = F.floor(F.col("length") / 1_000_000).alias("silent_seconds")
    return gaps_with_duration.where(F.col("length") > to_micros(pause)).select(
        *gaps.columns, silent_seconds
    )
