"""Load, backfill and repair jobs for the revenue tables."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.times import (
    BUSINESS_ZONE,
    MINUTE,
    local_date,
    utc_midnight,
    period_start,
    shift_timestamp,
)
from tillflow.operators.events import parse_timestamped_sales
from tillflow.operators.revenue import (
    WINDOW_SIZE,
    add_up_days,
    daily_revenue,
    windowed_revenue,
)
from tillflow.operators.rows import (
    diff_rows,
    drop_missing,
    anti_join,
    deduplicate_events,
    semi_join,
    union_by_name,
)
from tillflow.schemas import ARRIVAL_ORDER
from tillflow.sources.lake import Lake
from tillflow.sources.tables import Table, WriteId
from tillflow.sources.workspace import cached, materialize

_WINDOW_KEY_COLUMNS = ("platform", "window_start", "window_end")
_ROLLUP_PREDICATE = "last_load IS NULL"


def roll_up_daily_sales(lake: Lake, time_zone: str = BUSINESS_ZONE) -> None:
    """Aggregate `sales_realtime` by day in `time_zone` and sync the result to the rollup rows of `sales_daily`.

    Replaces all previous rollup rows regardless of their time zone and preserves rows from incremental loads. Only
    changed partitions are rewritten. Rollup rows have no sale count or load number, as the source windows lack them.
    """
    table = lake.table("sales_daily")
    with cached(daily_revenue(lake.read("sales_realtime"), time_zone)) as rollup:
        partitions = table.partitions_of(
            diff_rows(
                table.read().where(_ROLLUP_PREDICATE).select(*rollup.columns), rollup
            )
        )
        changed = rollup.where(F.col("sale_date").cast("string").isin(list(partitions)))
        table.rewrite(
            partitions,
            lambda existing: table.clustered(
                union_by_name(drop_missing(existing, "last_load"), changed)
            ),
        )


def merge_daily_load(
    lake: Lake, sales: DataFrame, load_id: int, time_zone: str = BUSINESS_ZONE
) -> None:
    """Merge an incremental load of sales into the affected days of `sales_daily`. Idempotent per `load_id`.

    Loads add to the output of `roll_up_daily_sales`, so they should only contain sales absent from `sales_realtime`.
    """
    increments = drop_missing(sales, "event_time", "total").select(
        "platform",
        local_date("event_time", time_zone).alias("sale_date"),
        F.col("total").alias("total_revenue"),
        F.lit(1).alias("sale_count"),
        F.lit(load_id).alias("last_load"),
    )

    def merge_load_rows(df: DataFrame) -> DataFrame:
        return union_by_name(
            add_up_days(drop_missing(df, "last_load")), df.where(_ROLLUP_PREDICATE)
        )

    with cached(add_up_days(increments)) as daily_totals:
        lake.table("sales_daily").merge(
            daily_totals, merge_load_rows, WriteId(f"load-{load_id}")
        )


def backfill_windows(
    lake: Lake,
    sales: DataFrame,
    keys: Sequence[str] = ("platform",),
    size: str = WINDOW_SIZE,
    table: str = "sales_realtime",
    before: date | None = None,
) -> None:
    """Backfill revenue windows from `sales`, overwriting only the UTC date partitions they cover.

    If `before` is set, all earlier partitions are rebuilt from `sales` alone, and sales from that date on are ignored.
    """
    target, partitions = lake.table(table), None
    if missing_columns := set(keys) - set(target.layout.columns):
        raise ValueError(
            f"{table} has no column for {', '.join(sorted(missing_columns))}"
        )
    in_range = F.col("window_start") < utc_midnight(before) if before else F.lit(True)
    rebuilt = windowed_revenue(sales, keys, size).where(in_range)
    if before:
        rebuilt = materialize(rebuilt)
        partitions = target.partitions_of(
            union_by_name(target.read().where(in_range), rebuilt)
        )
    target.replace(target.clustered(rebuilt), partitions)


def filter_on_time_sales(
    sales: DataFrame, lateness: timedelta = 2 * MINUTE
) -> DataFrame:
    """Keep the sales a streaming job would count: those received less than `lateness` after their minute ended."""
    return sales.where(
        F.col("received_at")
        < shift_timestamp(period_start("event_time", MINUTE), MINUTE + lateness)
    )


def get_latest_sales(sales: DataFrame) -> DataFrame:
    """Return the last received version of each sale. Sales without an id cannot be deduplicated and are all kept."""
    order_columns = ["received_at", "total", "event_time", "platform"]
    return deduplicate_events(
        drop_missing(sales, "event_time", "total"), F.max, order_columns
    )


def diff_revenue_windows(existing: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the windows that differ, with the `repair` (insert, update or delete) to apply to `existing`."""
    combined = union_by_name(
        existing.withColumnRenamed("total_revenue", "stored_revenue"),
        expected.withColumnRenamed("total_revenue", "correct_revenue"),
    )
    compared = combined.groupBy(*_WINDOW_KEY_COLUMNS).agg(
        *(
            F.max(column).alias(column)
            for column in ("stored_revenue", "correct_revenue")
        )
    )
    repair_action = F.when(F.isnull("stored_revenue"), "insert").when(
        F.isnull("correct_revenue"), "delete"
    )
    mismatches = compared.where(~F.equal_null("stored_revenue", "correct_revenue"))
    return mismatches.withColumn("repair", repair_action.otherwise("update"))


def repair_windows(lake: Lake, sales: DataFrame) -> DataFrame:
    """Reconcile `sales_realtime` with the complete `sales` after deduplication, and return the repairs applied.

    Only date partitions containing an incorrect window are rewritten.
    """
    table = lake.table("sales_realtime")
    return _apply_repairs(
        table, table.read(), windowed_revenue(get_latest_sales(sales))
    )


def deduplicate_resent_sales(
    lake: Lake, messages: DataFrame, start_date: date
) -> DataFrame:
    """Recompute existing windows from `start_date` using each sale's first arrival, and return the repairs applied.

    `messages` are the messages consumed by the revenue job. Windows still open in that job are left untouched.
    """
    table = lake.table("sales_realtime")
    existing = table.read().where(F.col("window_start") >= utc_midnight(start_date))
    sales = parse_timestamped_sales(messages, "event_id", "platform")
    first_arrivals = deduplicate_events(
        sales, F.min, [*ARRIVAL_ORDER, "total", "event_time", "platform"]
    )
    return _apply_repairs(
        table,
        existing,
        semi_join(windowed_revenue(first_arrivals), existing, _WINDOW_KEY_COLUMNS),
    )


def _apply_repairs(table: Table, existing: DataFrame, expected: DataFrame) -> DataFrame:
    repairs = materialize(diff_revenue_windows(existing, expected))

    def merge_repairs(existing: DataFrame) -> DataFrame:
        upserts = drop_missing(repairs, "correct_revenue").select(
            *_WINDOW_KEY_COLUMNS, F.col("correct_revenue").alias("total_revenue")
        )
        return table.clustered(
            anti_join(existing, repairs, _WINDOW_KEY_COLUMNS).unionByName(upserts)
        )

    table.rewrite(table.partitions_of(repairs), merge_repairs)
    return repairs.drop("window_end")
