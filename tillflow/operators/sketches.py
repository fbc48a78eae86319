"""Approximate aggregations using bounded-size sketches, built map-side before the shuffle.

IDs are hashed before being added to a sketch, because sketches would otherwise ignore empty strings.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.money import exceeds
from tillflow.functions.times import utc_date, utc_week
from tillflow.operators.revenue import LATENESS
from tillflow.operators.rows import drop_missing, union_by_name
from tillflow.operators.sequences import Sequences, running_sum
from tillflow.sources.workspace import materialize

# 2^14 registers: 0.8% standard error in at most 16 kB, and nearly exact at low cardinality.
DISTINCT_PRECISION = 14
# Inclusion-exclusion compounds the error of three estimates, so use a higher precision (0.4% standard error each).
OVERLAP_PRECISION = 16


def daily_audience_sketches(
    views: DataFrame, precision: int = DISTINCT_PRECISION
) -> DataFrame:
    """Count signed-in views and build a mergeable HLL sketch of `customers` per platform and UTC day."""
    return (
        drop_missing(views, "platform", "customer_id", "event_time")
        .groupBy("platform", utc_date("event_time").alias("view_date"))
        .agg(
            F.count("*").alias("view_count"),
            _hll_sketch("customer_id", precision).alias("customers"),
        )
    )


def audience_by_period(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate unique customers per platform at day, week and month grain."""
    starts = {
        "day": F.col("view_date"),
        "week": F.trunc("view_date", "week"),
        "month": F.trunc("view_date", "month"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    ]
    return (
        sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start", "platform")
        .agg(
            F.sum("view_count").alias("view_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "unique_customers"
            ),
        )
    )


def live_audience(
    views: DataFrame,
    window_duration: str = "5 minutes",
    slide_duration: str = "1 minute",
    watermark_delay: str = LATENESS,
    precision: int = DISTINCT_PRECISION,
) -> DataFrame:
    """Count views and estimate distinct sessions per platform and sliding window. Supports streaming input."""
    windows = (
        drop_missing(views, "event_time", "session_id")
        .withWatermark("event_time", watermark_delay)
        .groupBy("platform", F.window("event_time", window_duration, slide_duration))
        .agg(
            F.count("*").alias("view_count"),
            _hll_sketch("session_id", precision).alias("sessions"),
        )
    )
    return windows.select(
        "platform",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "view_count",
        F.hll_sketch_estimate("sessions").alias("active_sessions"),
    )


def audience_overlap(
    views: DataFrame, sales: DataFrame, precision: int = OVERLAP_PRECISION
) -> DataFrame:
    """Estimate the size of the customer union and intersection for each pair of platforms.

    The self-join uses one sketch per platform, not customer rows. Each platform joins those with a lower row number.
    """
    columns = ("platform", "customer_id")
    by_platform = drop_missing(
        union_by_name(views.select(*columns), sales.select(*columns)), *columns
    ).groupBy("platform")
    audiences = materialize(
        by_platform.agg(_hll_sketch("customer_id", precision).alias("sketch"))
    )
    numbered = (
        Sequences.of(audiences, [], ["platform"])
        .scan(number=running_sum(F.lit(1)))
        .rows
    )
    numbered = materialize(numbered.withColumn("size", F.hll_sketch_estimate("sketch")))
    preceding_numbers = F.explode(F.sequence(F.lit(0), F.col("number") - 1))
    pairs = numbered.alias("a").join(
        numbered.withColumn("number", preceding_numbers).alias("b"), "number"
    )
    union_sizes = pairs.withColumn(
        "combined_customers", F.hll_sketch_estimate(F.hll_union("a.sketch", "b.sketch"))
    )
    intersection = F.col("a.size") + F.col("b.size") - F.col("combined_customers")
    return union_sizes.select(
        F.col("a.platform").alias("platform_a"),
        F.col("b.platform").alias("platform_b"),
        "combined_customers",
        F.greatest(
            F.lit(0), F.least(intersection, "a.size", "b.size", "combined_customers")
        ).alias("shared_customers"),
    )


def ticket_quantiles(sales: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate p50, p90 and p99 of positive totals per region and UTC week, within `rank_error` of the exact rank."""
    estimates = F.percentile_approx(
        "total", [0.5, 0.9, 0.99], math.ceil(1 / rank_error)
    )
    return (
        drop_missing(sales, "event_time")
        .where(exceeds("total", 0))
        .groupBy("region", utc_week("event_time").alias("week_start"))
        .agg(
            F.count("*").alias("sale_count"),
            *(
                estimates[index].alias(name)
                for index, name in enumerate(["p50", "p90", "p99"])
            ),
        )
    )


def most_viewed_products(
    views: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return products with at least `min_share` of a UTC week's views. May include those up to `error` below it."""
    threshold = min_share - error / 2
    # A frequent-items sketch with m counters has error under 3.5 / m of the rows. Size it for half the error budget.
    num_counters = math.ceil(7 / error)
    top_k = math.ceil(1 / (min_share - error))
    frequent_items = F.call_function(
        "approx_top_k", F.col("product_name"), F.lit(top_k), F.lit(num_counters)
    )
    weeks = (
        drop_missing(views, "product_name", "event_time")
        .groupBy(utc_week("event_time").alias("week_start"))
        .agg(F.count("*").alias("week_views"), frequent_items.alias("frequent"))
    )
    products = weeks.select(
        "week_start",
        F.inline("frequent").alias("product_name", "estimated_views"),
        "week_views",
    )
    return products.where(F.col("estimated_views") >= threshold * F.col("week_views"))


def _hll_sketch(id_column: str, precision: int) -> Column:
    return F.hll_sketch_agg(F.xxhash64(id_column), precision)
