"""Purchase propensity model for signed-in visitors."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.times import HOUR, shift_timestamp
from tillflow.operators.events import purchases
from tillflow.operators.rows import drop_missing, union_by_name
from tillflow.operators.sequences import Sequences, following, previous, running_sum
from tillflow.sources.workspace import cached, materialize

_ENTRY_FEATURES = ("referrer", "device_type", "platform")
_COUNT_FEATURES = ("earlier_visits", "earlier_purchases")
_NUM_HASH_FEATURES = 1 << 16
# L2 regularization strength, in visits. Shrinks the coefficients of rare feature values toward 0.
_PRIOR_VISITS = 10


def build_labelled_visits(
    views: DataFrame, sales: DataFrame, horizon: timedelta = HOUR
) -> DataFrame:
    """Return one row per customer and session, with features as of its start and a `bought` within `horizon` label."""
    by_visit = drop_missing(views, "customer_id", "session_id", "event_time").groupBy(
        "customer_id", "session_id"
    )
    first_views = by_visit.agg(
        F.min(F.struct("event_time", *_ENTRY_FEATURES)).alias("entry")
    )
    visits = materialize(first_views.select("customer_id", "session_id", "entry.*"))

    join_keys = ["customer_id", "event_time"]
    timeline = union_by_name(
        visits.select(*join_keys),
        purchases(sales).select(*join_keys, F.col("event_time").alias("sale_time")),
    )
    is_sale = F.isnotnull("sale_time").cast("int")
    history = (
        Sequences.of(timeline, ["customer_id"], ["event_time"])
        .merge_ties(is_visit=F.max(F.isnull("sale_time")), sale_time=F.max("sale_time"))
        .scan(
            visits=running_sum(F.col("is_visit").cast("int")),
            sales=running_sum(is_sale),
            last_sale=previous("sale_time"),
            next_sale=following("sale_time"),
        )
        .where(F.col("is_visit"))
    )
    labelled_features = history.rows.select(
        *join_keys,
        (F.col("visits") - 1).alias("earlier_visits"),
        (F.col("sales") - is_sale).alias("earlier_purchases"),
        (F.col("last_sale") >= shift_timestamp("event_time", -horizon))
        .eqNullSafe(True)
        .alias("just_bought"),
        (F.coalesce("sale_time", "next_sale") <= shift_timestamp("event_time", horizon))
        .eqNullSafe(True)
        .alias("bought"),
    )
    return visits.join(labelled_features, join_keys).withColumnRenamed(
        "event_time", "started_at"
    )


def score_visits(
    views: DataFrame, sales: DataFrame, cutoff: datetime, horizon: timedelta = HOUR
) -> DataFrame:
    """Fit a logistic regression on visits whose label window closed before `cutoff`, and score visits from `cutoff` on."""
    visits = materialize(build_labelled_visits(views, sales, horizon))
    training_visits = visits.where(F.col("started_at") < cutoff - horizon)
    scored = _with_purchase_probability(
        visits.where(F.col("started_at") >= cutoff), training_visits
    )
    return scored.select(
        "customer_id", "session_id", "started_at", "bought", "probability"
    )


def _with_purchase_probability(
    visits: DataFrame, training_visits: DataFrame
) -> DataFrame:
    """Add a purchase `probability` column to `visits`, using a model fitted on `training_visits`."""
    num_examples, num_positives = training_visits.agg(
        F.count("*"), F.count_if("bought")
    ).first()
    if not 0 < num_positives < num_examples:
        return visits.withColumn(
            "probability", F.lit((num_positives + 1) / (num_examples + 2))
        )

    # Many visits have identical features, so train on distinct examples weighted by their counts.
    label = F.col("bought").cast("double").alias("label")
    weighted_examples = training_visits.groupBy(
        *_ENTRY_FEATURES, *_COUNT_FEATURES, "just_bought", label
    ).count()
    regularization = {
        "regParam": _PRIOR_VISITS / num_examples,
        "standardization": False,
    }
    with cached(_with_features(weighted_examples)) as training_data:
        model = LogisticRegression(weightCol="count", tol=1e-4, **regularization).fit(
            training_data
        )
    return model.transform(_with_features(visits)).withColumn(
        "probability", vector_to_array("probability")[1]
    )


def _with_features(visits: DataFrame) -> DataFrame:
    """Add a hashed `features` vector whose size is fixed regardless of referrer, device and platform cardinality."""
    input_cols = [*_ENTRY_FEATURES, *_COUNT_FEATURES, "just_bought"]
    hasher = FeatureHasher(
        numFeatures=_NUM_HASH_FEATURES, inputCols=input_cols, outputCol="features"
    )
    return hasher.transform(
        visits.withColumns({name: F.log1p(name) for name in _COUNT_FEATURES})
    )
