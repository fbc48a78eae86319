"""Stock levels over time and their impact on sales and product views.

A reading is the absolute stock level for one platform, warehouse and product. The latest reading by event time wins,
with ties broken by highest `event_id`, then highest quantity, so duplicates and arrival order do not affect results.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.times import DAY, validate_date_range, utc_midnight, utc_date
from tillflow.operators.alerts import LOW_STOCK, LOW_STOCK_THRESHOLD
from tillflow.operators.rows import drop_missing, union_by_name
from tillflow.operators.sequences import (
    Sequences,
    earlier_max,
    following,
    latest,
    previous,
    running_sum,
)
from tillflow.schemas import ARRIVAL_ORDER, STOCK_KEY
from tillflow.sources.workspace import materialize

RESTOCKED = "RESTOCKED"

_LISTING_KEY = ("platform", "product_name")


def filter_complete_readings(stock: DataFrame) -> DataFrame:
    """Drop stock events with a missing key column, event time or quantity."""
    return drop_missing(stock, *STOCK_KEY, "event_time", "stock_quantity")


def stock_levels(stock: DataFrame) -> DataFrame:
    """Return each key's latest stock level with its event time and ID. Supports streaming in update mode."""
    latest_readings = (
        filter_complete_readings(stock)
        .groupBy(*STOCK_KEY)
        .agg(_latest_reading().alias("reading"))
    )
    updated_at = F.col("reading.event_time").alias("updated_at")
    return latest_readings.select(
        *STOCK_KEY, "reading.stock_quantity", updated_at, "reading.event_id"
    )


def newest_levels(levels: DataFrame) -> DataFrame:
    """Deduplicate a union of `stock_levels` results, keeping the latest level per key."""
    return stock_levels(levels.withColumnRenamed("updated_at", "event_time"))


def diff_stock_levels(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the inserts and updates in `new` relative to `old`, with before and after values."""

    def pack_values(levels: DataFrame, name: str) -> DataFrame:
        return levels.select(
            *STOCK_KEY, F.struct("stock_quantity", "updated_at").alias(name)
        )

    joined = pack_values(new, "new").join(
        pack_values(old, "old"), list(STOCK_KEY), "left"
    )
    return joined.where(~F.col("new").eqNullSafe(F.col("old"))).select(
        *STOCK_KEY,
        F.when(F.col("old").isNull(), "insert")
        .otherwise("update")
        .alias("change_type"),
        F.col("old.stock_quantity").alias("old_quantity"),
        F.col("new.stock_quantity").alias("new_quantity"),
        F.col("old.updated_at").alias("old_updated_at"),
        F.col("new.updated_at").alias("new_updated_at"),
    )


def closing_levels(stock: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return each key's closing level per UTC day in the inclusive range, forward-filling days without readings."""
    validate_date_range(start_date, end_date)
    # Clamp earlier readings to the start date, so each key has at most one row per day in the range.
    from_date = F.greatest(utc_date("event_time"), F.lit(start_date)).alias("from_date")
    readings = filter_complete_readings(stock).where(
        F.col("event_time") < utc_midnight(end_date + DAY)
    )
    daily_levels = readings.groupBy(*STOCK_KEY, from_date).agg(
        _latest_reading().alias("reading")
    )
    next_date = F.lead("from_date").over(
        Window.partitionBy(*STOCK_KEY).orderBy("from_date")
    )
    intervals = daily_levels.withColumn(
        "to_date", F.coalesce(F.date_sub(next_date, 1), F.lit(end_date))
    )
    return intervals.withColumn(
        "snapshot_date", F.explode(F.sequence("from_date", "to_date"))
    ).select(
        "snapshot_date",
        *STOCK_KEY,
        "reading.stock_quantity",
        F.datediff("snapshot_date", utc_date("reading.event_time")).alias(
            "days_since_reading"
        ),
    )


def active_shortages(
    stock: DataFrame, threshold: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """Return keys now below `threshold`, with the shortage's start, its reading count and the prior shortage count."""
    is_low = F.col("reading.stock_quantity") < threshold
    readings = _partition_readings(stock).scan(
        was_low=previous(is_low), lows_so_far=running_sum(is_low.cast("int"))
    )
    is_shortage_start = is_low & ~F.coalesce("was_low", F.lit(False))
    shortage_stats = readings.rows.groupBy(*STOCK_KEY).agg(
        F.max_by("reading.stock_quantity", "event_time").alias("stock_quantity"),
        F.max("event_time").alias("updated_at"),
        F.max(F.when(is_shortage_start, F.col("event_time"))).alias("low_since"),
        (
            F.max("lows_so_far")
            - F.max(F.when(is_shortage_start, F.col("lows_so_far")))
            + 1
        ).alias("low_readings"),
        (F.count_if(is_shortage_start) - 1).alias("earlier_episodes"),
    )
    return shortage_stats.where(F.col("stock_quantity") < threshold)


def stock_transitions(
    readings: DataFrame, threshold: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """Return readings where a key drops below `threshold` or recovers, evaluated in arrival order.

    A reading is accepted only if it is newer than all earlier arrivals. Ties in arrival order are broken by event
    time, then by highest quantity. The `claim` column holds each reading's `reading_precedence`. A row with a null
    broker time sorts first and carries prior state: the `claim` of the key's last accepted reading.
    """
    partitions = Sequences.of(
        readings, STOCK_KEY, [*ARRIVAL_ORDER, "event_time"]
    ).merge_ties(claim=F.max("claim"))
    ordered = partitions.scan(standing=earlier_max("claim")).rows
    is_newer = F.col("standing").isNull() | (
        F.col("claim.time") > F.col("standing.time")
    )
    is_low = F.col("claim.stock_quantity") < threshold
    was_low = F.coalesce(F.col("standing.stock_quantity") < threshold, F.lit(False))
    alert_type = F.when(is_low, LOW_STOCK).otherwise(RESTOCKED).alias("alert_type")
    transitions = ordered.where(
        F.col("broker_time").isNotNull() & is_newer & (is_low != was_low)
    )
    return transitions.select(
        "message_id", *STOCK_KEY, alert_type, "claim.stock_quantity", "event_time"
    )


def reading_precedence() -> Column:
    """Build a sort key whose maximum is the last accepted reading: latest event time, then earliest arrival."""
    return F.struct(
        F.unix_micros("event_time").alias("time"),
        F.coalesce(-F.unix_micros("broker_time"), F.lit(0)).alias("earliness"),
        F.coalesce(-F.col("message_id"), F.lit(0)).alias("precedence"),
        "stock_quantity",
    )


def oversold_sales(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Return sales whose quantity exceeds the total reported by the platform's warehouses as of the sale time."""
    join_keys = [*_LISTING_KEY, "event_time"]
    sales = drop_missing(sales, *join_keys).where(F.col("quantity") > 0)
    deltas = _level_deltas(stock, F.col("reading.stock_quantity"))
    timeline = (
        Sequences.of(
            union_by_name(deltas, sales.select(*join_keys, "quantity")),
            _LISTING_KEY,
            ["event_time"],
        )
        .merge_ties(
            move=F.sum("move"), readings=F.count("move"), largest_sale=F.max("quantity")
        )
        .scan(known_stock=running_sum("move"), readings=running_sum("readings"))
        .where((F.col("readings") > 0) & (F.col("largest_sale") > F.col("known_stock")))
    )
    shortfalls = materialize(timeline.rows.select(*join_keys, "known_stock"))
    oversold = sales.join(shortfalls, join_keys).where(
        F.col("quantity") > F.col("known_stock")
    )
    return oversold.select(
        "event_id", "event_time", *_LISTING_KEY, "quantity", "known_stock"
    )


def days_of_cover(
    stock: DataFrame, sales: DataFrame, as_of: datetime, lookback_days: int = 28
) -> DataFrame:
    """Compute days of cover per platform and product from the sales rate in the `lookback_days` before `as_of`."""
    levels = stock_levels(stock.where(F.col("event_time") < as_of))
    is_recent = (F.col("event_time") >= as_of - lookback_days * DAY) & (
        F.col("event_time") < as_of
    )
    units = union_by_name(
        levels.select(
            *_LISTING_KEY, F.greatest("stock_quantity", F.lit(0)).alias("in_stock")
        ),
        sales.where(is_recent & (F.col("quantity") > 0)).select(
            *_LISTING_KEY, "quantity"
        ),
    )
    listings = units.groupBy(*_LISTING_KEY).agg(
        F.sum("in_stock").alias("units_in_stock"),
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units_sold"),
    )
    cover_days = F.try_divide(F.col("units_in_stock") * lookback_days, "units_sold")
    return drop_missing(listings, "units_in_stock").withColumn(
        "days_of_cover", cover_days
    )


def stockout_periods(stock: DataFrame) -> DataFrame:
    """Return periods `[out_from, out_until)` when a platform's product is out of stock in all reporting warehouses."""
    is_stockout = F.col("stocked_warehouses") == 0
    deltas = _level_deltas(stock, F.col("reading.stock_quantity") > 0)
    periods = (
        Sequences.of(deltas, _LISTING_KEY, ["event_time"])
        .merge_ties(move=F.sum("move"))
        .scan(stocked_warehouses=running_sum("move"))
        .scan(
            was_out=previous(is_stockout),
            out_until=following(F.when(~is_stockout, F.col("event_time"))),
        )
        .where(is_stockout & ~F.coalesce("was_out", F.lit(False)))
    )
    return periods.rows.select(
        *_LISTING_KEY, F.col("event_time").alias("out_from"), "out_until"
    )


def stockout_views(stock: DataFrame, views: DataFrame) -> DataFrame:
    """Count the product's views and distinct viewers during each stockout.

    Uses an as-of lookup of each view's latest stockout. A range join would compare it to all the product's stockouts.
    """
    periods = materialize(stockout_periods(stock))
    period = F.struct("out_from", "out_until").alias("period")
    timeline = union_by_name(
        periods.select(*_LISTING_KEY, F.col("out_from").alias("event_time"), period),
        drop_missing(views, *_LISTING_KEY, "event_time").select(
            *_LISTING_KEY, "event_time", "customer_id"
        ),
    )
    is_in_period = F.col("period.out_until").isNull() | (
        F.col("event_time") < F.col("period.out_until")
    )
    stockout_events = (
        Sequences.of(timeline, _LISTING_KEY, ["event_time", "customer_id"])
        .merge_ties(views=F.count_if(F.col("period").isNull()), period=F.max("period"))
        .scan(period=latest("period"))
        .where(F.col("period").isNotNull() & is_in_period)
    )
    return stockout_events.rows.groupBy(
        *_LISTING_KEY, "period.out_from", "period.out_until"
    ).agg(
        F.sum("views").alias("view_count"),
        F.count_distinct("customer_id").alias("viewers"),
    )


def _latest_reading() -> Column:
    return F.max(F.struct("event_time", "event_id", "stock_quantity"))


def _partition_readings(stock: DataFrame) -> Sequences:
    """Partition readings by key and order by event time, deduplicating to one `reading` per timestamp."""
    readings = Sequences.of(filter_complete_readings(stock), STOCK_KEY, ["event_time"])
    return readings.merge_ties(reading=F.max(F.struct("event_id", "stock_quantity")))


def _level_deltas(stock: DataFrame, level: Column) -> DataFrame:
    """Compute each reading's per-warehouse change in `level`. Their running sum is the total across warehouses."""
    level = level.cast("bigint")
    readings = _partition_readings(stock).scan(level_before=previous(level)).rows
    delta = level - F.coalesce("level_before", F.lit(0))
    return materialize(
        readings.select(*_LISTING_KEY, "event_time", delta.alias("move"))
    )
