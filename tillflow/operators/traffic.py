"""Session metrics, sessionization and view-to-purchase conversion."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.money import exceeds
from tillflow.functions.times import (
    HOUR,
    micros_between,
    period_start,
    shift_timestamp,
    utc_date,
)
from tillflow.operators.graphs import page_rank
from tillflow.operators.rows import drop_missing, union_by_name
from tillflow.operators.sequences import Sequences, following, previous
from tillflow.sources.workspace import materialize

VISIT_GAP = timedelta(minutes=30)
VISITOR_KEY = ("customer_id", "platform")
VISITOR_PRODUCT_KEY = ("customer_id", "platform", "product_name")


def session_traffic(views: DataFrame) -> DataFrame:
    """Aggregate sessions, bounces, sign-ins, views and duration by the entry view's UTC date, referrer and device."""
    distinct_views = (
        drop_missing(views, "session_id", "event_time")
        .groupBy("session_id", "event_time", "event_id")
        .agg(
            F.min(F.struct("referrer", "device_type")).alias("origin"),
            F.count("customer_id").alias("signed_in"),
        )
    )
    sessions = distinct_views.groupBy("session_id").agg(
        F.min(
            F.struct("event_time", "event_id", "origin.referrer", "origin.device_type")
        ).alias("entry"),
        F.max("event_time").alias("ended_at"),
        F.count("*").alias("views"),
        F.sum("signed_in").alias("signed_in"),
    )
    session_date = utc_date("entry.event_time").alias("session_date")
    return sessions.groupBy(session_date, "entry.referrer", "entry.device_type").agg(
        F.count("*").alias("session_count"),
        F.count_if(F.col("views") == 1).alias("bounce_count"),
        F.count_if(F.col("signed_in") > 0).alias("signed_in_count"),
        F.sum("views").alias("view_count"),
        (F.avg(micros_between("entry.event_time", "ended_at")) / 1e6).alias(
            "average_seconds"
        ),
    )


def customer_visits(views: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Sessionize each visitor's views by inactivity `gap`, counting views and distinct products per visit.

    Views in the same time bucket of length `gap` always belong to one visit, so the window runs over buckets instead
    of individual views. This limits skew: even a crawler has only a few dozen buckets per day.
    """
    views = drop_missing(views, *VISITOR_KEY, "event_time").withColumn(
        "period", period_start("event_time", gap)
    )
    by_bucket = views.groupBy(*VISITOR_KEY, "period")
    buckets = by_bucket.agg(
        F.min("event_time").alias("begin"), F.max("event_time").alias("end")
    )
    visitor_window = Window.partitionBy(*VISITOR_KEY).orderBy("period")
    timeout_at = shift_timestamp(
        F.max("end").over(visitor_window.rowsBetween(Window.unboundedPreceding, -1)),
        gap,
    )
    visits = (
        buckets.withColumn(
            "opening",
            F.when(F.col("begin") <= timeout_at, None).otherwise(F.col("begin")),
        )
        .withColumn("first_view_at", F.max("opening").over(visitor_window))
        .withColumn(
            "last_view_at",
            F.max("end").over(Window.partitionBy(*VISITOR_KEY, "first_view_at")),
        )
    )
    product_views = views.groupBy(*VISITOR_KEY, "period", "product_name").count()
    return (
        product_views.join(visits, [*VISITOR_KEY, "period"])
        .groupBy(*VISITOR_KEY, "first_view_at", "last_view_at")
        .agg(
            F.sum("count").alias("view_count"),
            F.count_distinct("product_name").alias("product_count"),
        )
    )


def product_touches(views: DataFrame, sales: DataFrame) -> DataFrame:
    """Union the product views and paid sales of identified customers. Supports streaming input."""
    touches = union_by_name(
        views.withColumn("is_sale", F.lit(False)),
        sales.where(exceeds("total", 0)).withColumn("is_sale", F.lit(True)),
    )
    return drop_missing(touches, *VISITOR_PRODUCT_KEY, "event_time").select(
        *VISITOR_PRODUCT_KEY, "event_time", "is_sale"
    )


def view_outcomes(touches: DataFrame, within: timedelta = HOUR) -> DataFrame:
    """Return each distinct view with the time of the first purchase, if any, in the conversion window `within`."""
    timeline = (
        Sequences.of(touches, VISITOR_PRODUCT_KEY, ["event_time"])
        .merge_ties(
            viewed=~F.min("is_sale"),
            sale_time=F.max(F.when(F.col("is_sale"), F.col("event_time"))),
        )
        .scan(next_sale_time=following("sale_time"))
    )
    first_sale = F.coalesce("sale_time", "next_sale_time")
    bought_at = F.when(
        first_sale <= shift_timestamp("event_time", within), first_sale
    ).alias("bought_at")
    return timeline.rows.where("viewed").select(
        *VISITOR_PRODUCT_KEY, F.col("event_time").alias("viewed_at"), bought_at
    )


def navigation_rank(views: DataFrame, damping: float = 0.85) -> DataFrame:
    """Score products by weighted PageRank over product-to-product transitions within sessions."""
    order_by = ["event_time", "product_name"]
    page_views = Sequences.of(
        drop_missing(views, "session_id", *order_by), ["session_id"], order_by
    )
    transitions = page_views.merge_ties().scan(source=previous("product_name")).rows
    # Entry views and reloads have a null source: they add no edge, but their product still becomes a node.
    source = F.nullif("source", "product_name").alias("source")
    target = F.col("product_name").alias("target")
    transition_counts = materialize(
        transitions.groupBy(source, target).agg(F.count("*").alias("weight"))
    )
    edges = drop_missing(transition_counts, "source")
    scores = page_rank(
        transition_counts.select(F.col("target").alias("node")).distinct(),
        edges,
        damping,
    )
    incoming_weights = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("weight")
    )
    return scores.join(incoming_weights, "node", "left").select(
        F.col("node").alias("product_name"),
        F.coalesce("weight", F.lit(0)).alias("incoming_weight"),
        "score",
    )
