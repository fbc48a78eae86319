"""Customer and traffic queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.maintenance.history import (
    write_audience_sketches,
    rebuild_customer_profiles,
)
from tillflow.models.propensity import score_visits
from tillflow.models.recommendations import recommend
from tillflow.models.segments import segment_customers
from tillflow.operators import attribution, customers, sketches, traffic
from tillflow.plans.periods import TRAINING_CUTOFF
from tillflow.sources.dataset import Dataset
from tillflow.sources.lake import Lake
from tillflow.streaming.audience import live_audience_job, view_outcome_job, visit_job


def customer_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Write one profile per customer, including anonymous views from sessions in which they signed in."""
    dataset = Dataset(spark, folder)
    lake = Lake.scratch(spark)
    rebuild_customer_profiles(lake, dataset.views.read(), dataset.sales.read())
    return lake.read("customer_profiles")


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(Dataset(spark, folder).sales.read())


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention and spend for weekly cohorts of first-time buyers."""
    return customers.weekly_cohorts(Dataset(spark, folder).sales.read())


def rolling_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active customer counts per platform."""
    dataset = Dataset(spark, folder)
    return customers.active_customers(dataset.views.read(), dataset.sales.read())


def linked_customer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts linked by shared sessions, such as households or fraud rings, with their combined revenue."""
    dataset = Dataset(spark, folder)
    return customers.find_linked_groups(dataset.views.read(), dataset.sales.read())


def session_traffic_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily session metrics by referrer and device."""
    return traffic.session_traffic(Dataset(spark, folder).views.read())


def last_touch_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute sales to the referrer and device of the buyer's last view in a seven-day lookback window."""
    dataset = Dataset(spark, folder)
    return attribution.last_touch_revenue(dataset.sales.read(), dataset.views.read())


def referrer_removal_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compute multi-touch attribution by removal effect: the share of conversions lost without each referrer."""
    dataset = Dataset(spark, folder)
    return attribution.removal_effects(dataset.views.read(), dataset.sales.read())


def stream_customer_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize the view stream into visits that end after 30 minutes of inactivity."""
    lake = Lake.scratch(spark)
    visit_job(Dataset(spark, folder).views, lake).catch_up()
    return lake.read("customer_visits")


def stream_view_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Match the view and sale streams to identify which views converted within an hour."""
    dataset = Dataset(spark, folder)
    lake = Lake.scratch(spark)
    view_outcome_job(dataset.views, dataset.sales, lake).catch_up()
    return lake.read("view_outcomes")


def stream_live_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Stream approximate session counts per platform over a five-minute sliding window."""
    lake = Lake.scratch(spark)
    live_audience_job(Dataset(spark, folder).topic, lake).catch_up()
    return lake.read("live_audience")


def approx_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Write daily HLL sketches and merge them to estimate unique viewers per day, week and month."""
    lake = Lake.scratch(spark)
    write_audience_sketches(lake, Dataset(spark, folder).views.read())
    return sketches.audience_by_period(lake.read("audience_sketches"))


def approx_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how many customers each pair of platforms shares, and their combined reach."""
    dataset = Dataset(spark, folder)
    return sketches.audience_overlap(dataset.views.read(), dataset.sales.read())


def purchase_propensity(
    spark: SparkSession, folder: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train a model to predict a purchase within an hour, and score sessions from `cutoff` onward."""
    dataset = Dataset(spark, folder)
    return score_visits(dataset.views.read(), dataset.sales.read(), cutoff)


def product_recommendations(
    spark: SparkSession, folder: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on events before `cutoff` and recommend ten new products to each customer."""
    dataset = Dataset(spark, folder)
    is_training = F.col("event_time") < cutoff
    return recommend(
        dataset.views.read().where(is_training), dataset.sales.read().where(is_training)
    )


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into five segments by purchase behaviour."""
    return segment_customers(Dataset(spark, folder).sales.read())
