"""Last-touch and Markov chain attribution of sales to referrers."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.money import exceeds, from_cents, to_cents
from tillflow.functions.times import DAY, shift_timestamp
from tillflow.operators.events import purchases
from tillflow.operators.matrices import sum_of_powers
from tillflow.operators.rows import drop_missing, union_by_name
from tillflow.operators.sequences import (
    Sequences,
    following,
    latest,
    previous,
    running_sum,
)
from tillflow.sources.workspace import materialize


def last_touch_revenue(
    sales: DataFrame, views: DataFrame, lookback: timedelta = 7 * DAY
) -> DataFrame:
    """Attribute sales and revenue to the referrer and device of the buyer's last same-platform view within `lookback`."""
    key_cols = ("customer_id", "platform", "event_time")
    paid_sales = sales.where(exceeds("total", 0)).select(
        *key_cols, F.lit(1).alias("sales"), to_cents("total").alias("cents")
    )
    touchpoint = F.struct("event_time", "event_id", "referrer", "device_type").alias(
        "touch"
    )
    timeline = drop_missing(
        union_by_name(
            drop_missing(views, "referrer").select(*key_cols, touchpoint), paid_sales
        ),
        *key_cols
    )
    attributed = (
        Sequences.of(timeline, ["customer_id", "platform"], ["event_time"])
        .merge_ties(touch=F.max("touch"), sales=F.sum("sales"), cents=F.sum("cents"))
        .scan(touch=latest("touch"))
        .where(F.isnotnull("sales"))
        .rows.withColumn(
            "touch",
            F.when(
                F.col("touch.event_time") >= shift_timestamp("event_time", -lookback),
                F.col("touch"),
            ),
        )
    )
    unattributable = paid_sales.where(
        F.isnull("customer_id") | F.isnull("platform") | F.isnull("event_time")
    )
    return (
        union_by_name(attributed, unattributable)
        .groupBy("platform", "touch.referrer", "touch.device_type")
        .agg(
            F.sum("sales").alias("sale_count"),
            from_cents(F.sum("cents")).alias("revenue"),
        )
    )


def build_journey_steps(views: DataFrame, sales: DataFrame) -> DataFrame:
    """Assign each distinct view to a `journey`: a customer's sequence of views up to a sale or the end of the data.

    `opens` flags a journey's first step, `next_referrer` is the referrer of the next step, if any, and `converts`
    flags a step that is immediately followed by a sale.
    """
    view_cols = ("customer_id", "event_time", "referrer")
    timeline = union_by_name(
        drop_missing(views, *view_cols).select(
            *view_cols, F.lit(False).alias("is_sale")
        ),
        purchases(sales).select(
            "customer_id", "event_time", F.lit(True).alias("is_sale")
        ),
    )
    sequenced = (
        Sequences.of(timeline, ["customer_id"], ["event_time", "is_sale", "referrer"])
        .merge_ties()
        .scan(
            journey=running_sum(F.col("is_sale").cast("int")),
            after_sale=previous("is_sale"),
            successor=following(F.struct("is_sale", "referrer")),
        )
    )
    return sequenced.rows.where(~F.col("is_sale")).select(
        "customer_id",
        "journey",
        "referrer",
        F.coalesce("after_sale", F.lit(True)).alias("opens"),
        F.col("successor.referrer").alias("next_referrer"),
        F.coalesce("successor.is_sale", F.lit(False)).alias("converts"),
    )


def removal_effects(views: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute the share of conversions lost by removing each referrer, modelling journeys as a Markov chain.

    The loss is the probability of reaching the referrer times the probability of converting from it, so the chain
    is solved once for all referrers instead of once per removal.
    """
    steps = materialize(build_journey_steps(views, sales))
    journey_count = F.count_distinct("customer_id", "journey").alias("journey_count")
    referrer_counts = materialize(
        steps.groupBy("referrer").agg(journey_count, F.count("*").alias("views"))
    )
    referrers = materialize(
        Sequences.of(referrer_counts, [], ["referrer"])
        .scan(row=running_sum(F.lit(1)))
        .rows
    )

    # Referrer states are indexed from 1, and state 0 is the conversion state.
    transition_counts = (
        steps.where("converts OR next_referrer IS NOT NULL")
        .groupBy("referrer", "next_referrer")
        .count()
    )
    target_states = referrers.selectExpr("referrer AS next_referrer", "row AS column")
    transitions = (
        materialize(transition_counts)
        .join(referrers, "referrer")
        .join(target_states, "next_referrer", "left")
    )
    transition_matrix = transitions.selectExpr(
        "row", "coalesce(column, 0) AS column", "count / views AS value"
    )
    expected_visits = sum_of_powers(transition_matrix, referrers.count() + 1).groupBy(
        "row"
    )
    state_stats = expected_visits.agg(
        F.expr("sum(if(column = row, value, 0)) AS returns"),
        F.expr("sum(if(column = 0, value, 0)) AS converts"),
    )

    # The chain reproduces the observed per-referrer view counts and conversion count, so use those directly.
    expected_first_visits = F.col("views") / (1 + F.coalesce("returns", F.lit(0.0)))
    effect = F.try_divide(
        expected_first_visits * F.coalesce("converts", F.lit(0.0)),
        F.lit(steps.where("converts").count()),
    )
    return referrers.join(state_stats, "row", "left").select(
        "referrer", "journey_count", effect.alias("removal_effect")
    )
