"""Streaming jobs that generate alerts from the event topic."""

from collections.abc import Iterable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.models.anomalies import REVIEW_THRESHOLD, score_sales
from tillflow.operators.alerts import (
    ALERT_FIELDS,
    HIGH_TICKET_THRESHOLD,
    LOW_STOCK_THRESHOLD,
    VELOCITY_WINDOW,
    AlertRule,
    high_ticket_rule,
    low_stock_rule,
    message_alerts,
    velocity_alerts,
)
from tillflow.operators.events import (
    parse_events_of_type,
    parse_events,
    purchases,
    parse_timestamped_events,
    parse_timestamped_sales,
    filter_valid_sales,
)
from tillflow.operators.rows import union_by_name
from tillflow.operators.silence import (
    SILENCE_THRESHOLD,
    active_stretches,
    aggregate_heartbeats,
    detect_silences,
)
from tillflow.operators.stock import (
    reading_precedence,
    filter_complete_readings,
    stock_transitions,
)
from tillflow.schemas import ARRIVAL_ORDER, EVENT_FIELDS, SALE, STOCK_KEY, STOCK_UPDATE
from tillflow.sources.files import LATEST
from tillflow.sources.lake import Lake
from tillflow.sources.tables import WriteId
from tillflow.sources.topic import Topic
from tillflow.streaming.incremental import revise_nearby
from tillflow.streaming.job import NO_DELAY_TRIGGER, StreamJob
from tillflow.streaming.state import max_over_previous_batches, large_state_config


def alert_job(
    topic: Topic,
    lake: Lake,
    low_stock_below: int = LOW_STOCK_THRESHOLD,
    high_ticket_above: float = HIGH_TICKET_THRESHOLD,
) -> StreamJob:
    """Append a row to `alerts` for every low stock reading and every high-value sale."""
    rules = [low_stock_rule(low_stock_below), high_ticket_rule(high_ticket_above)]
    return rule_alert_job(topic, lake, rules, ALERT_FIELDS, "alerts")


def rule_alert_job(
    topic: Topic,
    lake: Lake,
    rules: Sequence[AlertRule],
    fields: Iterable[str] = EVENT_FIELDS,
    table_name: str = "rule_alerts",
) -> StreamJob:
    """Append one alert per message and matching rule. `fields` must include all fields the rules and table use.

    There is no state, shuffle or watermark, so late events always trigger alerts. Stale alerts are not actionable
    for on-call staff, so by default the first run starts at the latest offset and micro-batches run back to back.
    """
    build_alerts = partial(message_alerts, rules=rules, fields=tuple(fields))
    return StreamJob(
        table_name,
        topic,
        lake,
        build_alerts,
        lake.table(table_name),
        trigger=NO_DELAY_TRIGGER,
        position=LATEST,
    )


def stock_transition_job(
    topic: Topic, lake: Lake, threshold: int = LOW_STOCK_THRESHOLD
) -> StreamJob:
    """Append to `stock_transition_alerts` once when stock drops below `threshold` and once when it recovers.

    The state store holds the last accepted reading per key, so batch cost is independent of the total key count.
    """
    alerts = lake.table("stock_transition_alerts")

    def parse_readings_with_state(messages: DataFrame) -> DataFrame:
        updates = filter_complete_readings(
            parse_timestamped_events(
                messages, STOCK_UPDATE, [*STOCK_KEY, "stock_quantity"]
            )
        )
        readings = updates.select(
            *STOCK_KEY,
            *ARRIVAL_ORDER,
            "event_time",
            reading_precedence().alias("claim")
        )
        return union_by_name(
            readings,
            max_over_previous_batches(
                readings, STOCK_KEY, F.col("claim")
            ).withColumnRenamed("before", "claim"),
        )

    def write_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        alerts.append(
            alerts.clustered(stock_transitions(batch_df, threshold)), write_id
        )

    settings = large_state_config(lake.spark)
    return StreamJob(
        "stock_transition_alerts",
        topic,
        lake,
        parse_readings_with_state,
        write_batch,
        settings=settings,
        appends_to=[alerts],
    )


def purchase_velocity_job(
    topic: Topic,
    lake: Lake,
    span: timedelta = VELOCITY_WINDOW,
    min_sales: int = 3,
    above: float = HIGH_TICKET_THRESHOLD,
) -> StreamJob:
    """Update `velocity_alerts` with customers whose combined purchases in `span` exceed the high-ticket threshold."""
    history = lake.table("customer_purchases")
    alerts = lake.table("velocity_alerts")

    def parse_purchases(messages: DataFrame) -> DataFrame:
        return purchases(
            parse_timestamped_sales(messages, "customer_id", "event_id")
        ).select(*history.layout.columns)

    build_alerts = partial(velocity_alerts, span=span, min_sales=min_sales, above=above)
    write_batch = revise_nearby(history, alerts, ["customer_id"], span, build_alerts)
    return StreamJob(
        "velocity_alerts",
        topic,
        lake,
        parse_purchases,
        write_batch,
        appends_to=[history, alerts],
    )


def platform_silence_job(
    topic: Topic, lake: Lake, pause: timedelta = SILENCE_THRESHOLD
) -> StreamJob:
    """Update `platform_silences` with gaps in activity. Ongoing gaps are detected using other platforms' traffic.

    The only persisted state is each platform's activity intervals.
    """
    activity = lake.table("platform_activity")
    silences = lake.table("platform_silences")

    def parse_heartbeats(messages: DataFrame) -> DataFrame:
        return parse_events(messages, ["platform"]).select("platform", "broker_time")

    def write_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        activity.merge(
            aggregate_heartbeats(batch_df, pause),
            partial(active_stretches, pause=pause),
            write_id,
        )
        silences.replace(detect_silences(activity.read(), pause), write_id=write_id)

    return StreamJob("platform_silences", topic, lake, parse_heartbeats, write_batch)


def sale_scoring_job(
    topic: Topic, lake: Lake, review_threshold: float = REVIEW_THRESHOLD
) -> StreamJob:
    """Append each valid sale and its anomaly score to `sale_scores`. Each batch uses the latest stored baselines."""
    scores = lake.table("sale_scores")
    fields = [name for name in scores.layout.columns if name in EVENT_FIELDS]

    def parse_sales(messages: DataFrame) -> DataFrame:
        return filter_valid_sales(parse_events_of_type(messages, SALE, fields)).select(
            *ARRIVAL_ORDER, *fields
        )

    def write_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        scored_df = score_sales(
            batch_df,
            lake.read("product_norms"),
            lake.read("customer_norms"),
            review_threshold,
        )
        scores.append(scored_df, write_id)

    return StreamJob(
        "sale_scores", topic, lake, parse_sales, write_batch, appends_to=[scores]
    )
