"""Streaming jobs for visitor analytics: live audience, sessionization and view-to-purchase attribution."""

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame

from tillflow.functions.times import HOUR
from tillflow.operators.events import parse_timestamped_events
from tillflow.operators.rows import drop_missing
from tillflow.operators.sketches import live_audience
from tillflow.operators.traffic import (
    VISITOR_PRODUCT_KEY,
    VISIT_GAP,
    VISITOR_KEY,
    customer_visits,
    product_touches,
    view_outcomes,
)
from tillflow.schemas import PRODUCT_VIEW
from tillflow.sources.files import EARLIEST, Source
from tillflow.sources.lake import Lake
from tillflow.sources.topic import Topic
from tillflow.streaming.incremental import revise_nearby
from tillflow.streaming.job import StreamJob
from tillflow.streaming.state import small_state_config


def live_audience_job(
    topic: Topic, lake: Lake, window_size: str = "5 minutes", slide: str = "1 minute"
) -> StreamJob:
    """Append each closed window's views and estimated sessions to `live_audience`. State is one sketch per window."""

    def aggregate_views(messages: DataFrame) -> DataFrame:
        return live_audience(
            parse_timestamped_events(
                messages, PRODUCT_VIEW, ["platform", "session_id"]
            ),
            window_size,
            slide,
        )

    # Sketches are small, so a task can hold thousands before falling back to sort-based aggregation.
    settings = {
        **small_state_config(lake.spark),
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    }
    return StreamJob(
        "live_audience",
        topic,
        lake,
        aggregate_views,
        lake.table("live_audience"),
        settings=settings,
    )


def visit_job(views: Source, lake: Lake, gap: timedelta = VISIT_GAP) -> StreamJob:
    """Sessionize views into `customer_visits`, including open visits. A late view may extend a visit or merge two."""
    tables = lake.table("visit_views"), lake.table("customer_visits")

    def filter_signed_in(df: DataFrame) -> DataFrame:
        return drop_missing(df, *VISITOR_KEY, "event_time").select(
            *VISITOR_PRODUCT_KEY, "event_time"
        )

    write_batch = revise_nearby(
        *tables,
        VISITOR_KEY,
        gap,
        partial(customer_visits, gap=gap),
        ("first_view_at", "last_view_at")
    )
    return StreamJob(
        "customer_visits", views, lake, filter_signed_in, write_batch, appends_to=tables
    )


def view_outcome_job(
    views: Source, sales: Source, lake: Lake, within: timedelta = HOUR
) -> StreamJob:
    """Write each view to `view_outcomes` immediately, and update it when a matching purchase arrives."""
    tables = lake.table("product_touches"), lake.table("view_outcomes")
    write_batch = revise_nearby(
        *tables, VISITOR_PRODUCT_KEY, within, partial(view_outcomes, within=within)
    )
    return StreamJob(
        "view_outcomes",
        _InteractionSource(views, sales),
        lake,
        lambda df: df,
        write_batch,
        appends_to=tables,
    )


@dataclass(frozen=True)
class _InteractionSource:
    """A source that combines the view and sale streams."""

    views: Source
    sales: Source

    @property
    def can_seek(self) -> bool:
        return self.views.can_seek and self.sales.can_seek

    def stream(self, position: str = EARLIEST) -> DataFrame:
        return product_touches(self.views.stream(position), self.sales.stream(position))
