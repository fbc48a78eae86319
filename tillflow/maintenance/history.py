"""Load jobs for the event history and the tables derived from it."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillflow.functions.times import utc_date
from tillflow.models.anomalies import customer_norms, product_norms
from tillflow.operators.cleaning import clean_sales
from tillflow.operators.customers import customer_profiles
from tillflow.operators.events import union_history
from tillflow.operators.products import category_history
from tillflow.operators.rows import union_by_name
from tillflow.operators.sketches import daily_audience_sketches
from tillflow.sources.lake import Lake
from tillflow.sources.tables import Table, empty_dataframe
from tillflow.sources.workspace import cached


def write_event_history(lake: Lake, events_by_type: Mapping[str, DataFrame]) -> None:
    """Write DataFrames keyed by event type to `event_history`, overwriting the date partitions they cover."""
    history = lake.table("event_history")
    history.replace(_align_to_history_schema(history, events_by_type))


def append_daily_arrivals(lake: Lake, events_by_type: Mapping[str, DataFrame]) -> None:
    """Append events to `event_history` in one pass, with the same file layout as one append per arrival date."""
    history = lake.table("event_history")
    history.append(
        _align_to_history_schema(history, events_by_type),
        apart_by=utc_date("received_at"),
    )


def rebuild_category_history(
    lake: Lake, views: DataFrame, stock: DataFrame, sales: DataFrame
) -> None:
    """Rebuild the `product_categories` dimension."""
    lake.table("product_categories").replace(category_history(views, stock, sales))


def rebuild_customer_profiles(lake: Lake, views: DataFrame, sales: DataFrame) -> None:
    """Rebuild the `customer_profiles` table."""
    lake.table("customer_profiles").replace(customer_profiles(views, sales))


def rebuild_clean_sales(lake: Lake, sales: DataFrame, catalog: DataFrame) -> None:
    """Fully rebuild `clean_sales`, since a resend can change a sale's date and new sales can change a spelling."""
    table = lake.table("clean_sales")
    partitions = table.partitions_of(
        union_by_name(table.read().select("event_time"), sales.select("event_time"))
    )
    table.replace(table.clustered(clean_sales(sales, catalog)), partitions)


def write_audience_sketches(lake: Lake, views: DataFrame) -> None:
    """Write sketches per platform and day to `audience_sketches`, overwriting the days covered by `views`."""
    table = lake.table("audience_sketches")
    with cached(daily_audience_sketches(views)) as sketches:
        partitions = table.partitions_of(sketches)
        table.rewrite(
            partitions,
            lambda existing: existing.join(sketches, "view_date", "anti").unionByName(
                sketches
            ),
        )


def rebuild_sale_norms(lake: Lake, sales: DataFrame) -> None:
    """Recompute `product_norms` and `customer_norms`. A running scoring job picks them up in its next batch."""
    lake.table("product_norms").replace(product_norms(sales))
    lake.table("customer_norms").replace(customer_norms(sales))


def _align_to_history_schema(
    table: Table, events_by_type: Mapping[str, DataFrame]
) -> DataFrame:
    """Union and cluster the events using the full table schema, including columns of absent event types."""
    return table.clustered(
        union_by_name(
            union_history(events_by_type),
            empty_dataframe(table.spark, table.layout.columns),
        )
    )
