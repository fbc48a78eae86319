"""Queries that raise alerts."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.maintenance.history import rebuild_sale_norms
from tillflow.operators import alerts
from tillflow.operators.rows import union_by_name
from tillflow.plans.periods import FEED_DAY_STARTS
from tillflow.schemas import SALE, STOCK_UPDATE
from tillflow.sources.dataset import Dataset
from tillflow.sources.files import EARLIEST
from tillflow.sources.lake import Lake
from tillflow.streaming import alerts as jobs
from tillflow.streaming.job import running
from tillflow.streaming.replay import Replay


def low_stock_alerts(
    spark: SparkSession, folder: str, below: int = alerts.LOW_STOCK_THRESHOLD
) -> DataFrame:
    """Generate low-stock alerts from a batch read of the topic."""
    return _topic_alerts(spark, folder, [alerts.low_stock_rule(below)])


def high_ticket_alerts(
    spark: SparkSession, folder: str, above: float = alerts.HIGH_TICKET_THRESHOLD
) -> DataFrame:
    """Generate high-value sale alerts from a batch read of the topic."""
    return _topic_alerts(spark, folder, [alerts.high_ticket_rule(above)])


def all_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply both default alert rules to a batch read of the topic."""
    return _topic_alerts(spark, folder, alerts.default_rules())


def stream_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the whole topic into `alerts`, flagging low stock and high-value sales."""
    lake = Lake.scratch(spark)
    jobs.alert_job(Dataset(spark, folder).topic, lake).catch_up(EARLIEST)
    return lake.read("alerts")


def alerts_start_latest_restart(
    spark: SparkSession,
    folder: str,
    start_at: datetime = FEED_DAY_STARTS[0],
    stop_at: datetime = FEED_DAY_STARTS[1],
) -> DataFrame:
    """Start the alert job at the latest offset, stop it, then restart it to process the backlog."""
    lake = Lake.scratch(spark)
    replay = Replay(Dataset(spark, folder).topic.read(), [start_at, stop_at])
    job = jobs.alert_job(replay.topic, lake)
    replay.deliver_next()
    with running([job.start()]) as (query,):
        replay.deliver_next()
        query.processAllAvailable()
    replay.deliver_next()
    job.catch_up()
    return lake.read("alerts")


def alerts_as_of_version(
    spark: SparkSession,
    folder: str,
    batch_boundaries: Sequence[datetime] = FEED_DAY_STARTS,
) -> DataFrame:
    """Commit alerts in batches, then use time travel to count them at each table version."""
    lake = Lake.scratch(spark)
    replay = Replay(Dataset(spark, folder).topic.read(), batch_boundaries)
    replay.feed(jobs.alert_job(replay.topic, lake))
    versions = range(len(batch_boundaries) + 1)
    history = union_by_name(
        *(
            lake.read("alerts", version).withColumn("version", F.lit(version))
            for version in versions
        )
    )
    return history.groupBy("version", "platform", "alert_type").agg(
        F.count("*").alias("alert_count")
    )


def merge_alert_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Generate alerts from stock and sales history and union the two feeds, which have different schemas."""
    dataset = Dataset(spark, folder)
    return alerts.historical_alerts(dataset.stock.read(), dataset.sales.read())


def custom_rule_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the alert stream with five custom rules. An event may match multiple rules."""
    rule_specs = [
        ("LOW_STOCK", STOCK_UPDATE, F.col("stock_quantity") < 25),
        ("OUT_OF_STOCK", STOCK_UPDATE, F.col("stock_quantity") <= 0),
        ("HIGH_TICKET", SALE, F.col("total") > 5000),
        ("REFUND", SALE, F.col("total") < 0),
        ("BULK_ORDER", SALE, F.col("quantity") >= 5),
    ]
    rules = [
        alerts.AlertRule(
            name,
            event_type,
            condition,
            alerts.format_message(name + ": {product_name}"),
        )
        for name, event_type, condition in rule_specs
    ]
    fields = [
        "event_id",
        "event_type",
        "platform",
        "product_name",
        "quantity",
        "total",
        "stock_quantity",
    ]
    lake = Lake.scratch(spark)
    jobs.rule_alert_job(Dataset(spark, folder).topic, lake, rules, fields).catch_up(
        EARLIEST
    )
    return lake.read("rule_alerts").drop("broker_time")


def stream_low_stock_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Alert once when a stock level drops below the threshold and once when it recovers."""
    lake = Lake.scratch(spark)
    jobs.stock_transition_job(Dataset(spark, folder).topic, lake).catch_up()
    return lake.read("stock_transition_alerts")


def stream_purchase_velocity_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag customers whose rapid purchases together exceed the high-ticket threshold, such as split orders."""
    lake = Lake.scratch(spark)
    jobs.purchase_velocity_job(Dataset(spark, folder).topic, lake).catch_up()
    return lake.read("velocity_alerts")


def stream_platform_silence(spark: SparkSession, folder: str) -> DataFrame:
    """Detect when a platform stops sending events, which would otherwise show only as missing revenue windows."""
    lake = Lake.scratch(spark)
    jobs.platform_silence_job(Dataset(spark, folder).topic, lake).catch_up()
    return lake.read("platform_silences")


def sale_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute product and customer baselines from sales history and score streaming sales against them."""
    dataset = Dataset(spark, folder)
    lake = Lake.scratch(spark)
    rebuild_sale_norms(lake, dataset.sales.read())
    jobs.sale_scoring_job(dataset.topic, lake).catch_up()
    return lake.read("sale_scores")


def _topic_alerts(
    spark: SparkSession, folder: str, rules: Sequence[alerts.AlertRule]
) -> DataFrame:
    return alerts.message_alerts(Dataset(spark, folder).topic.read(), rules).select(
        *alerts.ALERT_COLUMNS
    )
