"""Load jobs for the stock tables."""

from datetime import date

from pyspark.sql import DataFrame

from tillflow.functions.times import get_date_range
from tillflow.operators.stock import closing_levels, stock_levels
from tillflow.sources.lake import Lake
from tillflow.sources.tables import WriteId


def upsert_stock_readings(
    lake: Lake, stock: DataFrame, write_id: WriteId | None = None
) -> None:
    """Upsert the latest reading for each key into `stock_levels`. Stale readings have no effect.

    Uses merge-on-read: one row is appended per input key regardless of table size. Readers select the latest row
    for each key, and compaction drops the superseded rows.
    """
    lake.table("stock_levels").append(stock_levels(stock), write_id)


def write_stock_snapshots(lake: Lake, stock: DataFrame, start: date, end: date) -> None:
    """Write closing stock levels from `start` through `end` to `stock_snapshots`, overwriting those dates."""
    snapshots = lake.table("stock_snapshots")
    snapshots.replace(
        snapshots.clustered(closing_levels(stock, start, end)),
        get_date_range(start, end),
    )
