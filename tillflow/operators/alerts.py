"""Rule-based alerts on individual events and velocity alerts over sliding windows."""

import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.money import exceeds, from_cents, split_amount
from tillflow.functions.times import shift_timestamp
from tillflow.operators.events import parse_events, prefilter_by_event_type
from tillflow.operators.rows import union_by_name
from tillflow.operators.sequences import Sequences, running_sum
from tillflow.schemas import SALE, STOCK_UPDATE

# Types, thresholds and message templates of the two standard alerts. Consumers match on the exact message text.
LOW_STOCK = "LOW_STOCK"
LOW_STOCK_THRESHOLD = 10
LOW_STOCK_MESSAGE = "Estoque crítico: {product_name} ({stock_quantity} un)"
HIGH_TICKET = "HIGH_TICKET"
HIGH_TICKET_THRESHOLD = 3000
HIGH_TICKET_MESSAGE = "Venda Alta na {platform}: R$ {total}"

ALERT_COLUMNS = ("timestamp", "platform", "alert_type", "message", "event_id")
ALERT_FIELDS = (
    "event_id",
    "timestamp",
    "platform",
    "event_type",
    "product_name",
    "total",
    "stock_quantity",
)
"""Payload fields required by the standard alerts."""

VELOCITY_WINDOW = timedelta(minutes=10)


@dataclass(frozen=True)
class AlertRule:
    """A rule that emits an `alert_type` alert with `message` for each `event_type` event that satisfies `condition`."""

    alert_type: str
    event_type: str
    condition: Column
    message: Column

    @property
    def matches(self) -> Column:
        return (F.col("event_type") == self.event_type) & self.condition


def format_message(template: str) -> Column:
    """Substitute column values for a template's `{column}` placeholders. The result is null if any value is null."""
    parts = []
    for text, column, _, _ in Formatter().parse(template):
        parts.append(F.lit(text))
        if column:
            parts.append(F.col(column).cast("string"))
    return F.concat(*parts)


def low_stock_rule(below: int = LOW_STOCK_THRESHOLD) -> AlertRule:
    """Build a rule that matches stock updates with fewer than `below` units."""
    return AlertRule(
        LOW_STOCK,
        STOCK_UPDATE,
        F.col("stock_quantity") < below,
        format_message(LOW_STOCK_MESSAGE),
    )


def high_ticket_rule(above: float = HIGH_TICKET_THRESHOLD) -> AlertRule:
    """Build a rule that matches sales whose unrounded total exceeds `above`."""
    return AlertRule(
        HIGH_TICKET, SALE, exceeds("total", above), format_message(HIGH_TICKET_MESSAGE)
    )


def default_rules() -> list[AlertRule]:
    """Return the low-stock and high-ticket rules with their default thresholds."""
    return [low_stock_rule(), high_ticket_rule()]


def detect_alerts(events: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    """Return one row per event and matching rule, with `alert_type` and `message` added.

    All rules are evaluated in a single pass, so the source is read once regardless of the number of rules.
    """
    alert_structs = [
        F.when(
            rule.matches,
            F.struct(
                F.lit(rule.alert_type).alias("alert_type"),
                rule.message.alias("message"),
            ),
        )
        for rule in rules
    ]
    matched_events = events.where(
        reduce(operator.or_, (rule.matches for rule in rules))
    )
    return matched_events.select("*", F.inline(F.array(*alert_structs))).where(
        F.col("alert_type").isNotNull()
    )


def message_alerts(
    messages: DataFrame,
    rules: Sequence[AlertRule],
    fields: Iterable[str] = ALERT_FIELDS,
) -> DataFrame:
    """Prefilter messages by the rules' event types, parse `fields` and apply the rules. Supports streaming input."""
    if not rules:
        raise ValueError("at least one alert rule is needed")
    event_types = sorted({rule.event_type for rule in rules})
    return detect_alerts(
        parse_events(prefilter_by_event_type(messages, *event_types), fields), rules
    )


def historical_alerts(stock: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the union of standard alerts from stock and sales history, keeping each alert type's detail columns."""
    common_cols = ("event_id", "event_time", "platform", "alert_type", "product_name")
    stock_alerts = detect_alerts(
        stock.withColumn("event_type", F.lit(STOCK_UPDATE)), [low_stock_rule()]
    )
    sale_alerts = detect_alerts(
        sales.withColumn("event_type", F.lit(SALE)), [high_ticket_rule()]
    )
    return union_by_name(
        stock_alerts.select(*common_cols, "stock_quantity", "warehouse"),
        sale_alerts.select(*common_cols, "total", "customer_id"),
    )


def velocity_alerts(
    purchases: DataFrame,
    span: timedelta = VELOCITY_WINDOW,
    min_sales: int = 3,
    above: float = HIGH_TICKET_THRESHOLD,
) -> DataFrame:
    """Alert when a customer makes at least `min_sales` purchases totalling more than `above` in the trailing `span`.

    Each purchase is added to a running total at its event time and subtracted `span` later. This is linear in the
    number of purchases, whereas a sliding window frame is fully re-aggregated for every row.
    """
    deduplicated = purchases.select(
        "customer_id", "event_id", "event_time", "total"
    ).distinct()
    window_entry = F.struct(
        F.col("event_time").alias("alert_at"), F.lit(1).alias("sign")
    )
    window_exit = F.struct(
        shift_timestamp("event_time", span).alias("alert_at"), F.lit(-1).alias("sign")
    )
    deltas = deduplicated.select(
        "customer_id", "total", F.inline(F.array(window_entry, window_exit))
    )
    cents, excess = split_amount("total")
    measures = {
        "sale_count": F.lit(1),
        "cents": cents,
        "excess": excess,
        "excessive": excess.isNotNull().cast("int"),
    }
    running_totals = (
        Sequences.of(deltas, ["customer_id"], ["alert_at"])
        .merge_ties(
            bought=F.max("sign") > 0,
            **{
                name: F.sum(F.col("sign") * measure)
                for name, measure in measures.items()
            }
        )
        .scan(**{name: running_sum(name) for name in measures})
        .rows.withColumn(
            "amount", from_cents("cents") + F.expr("if(excessive > 0, excess, 0)")
        )
    )
    is_suspicious = (
        F.col("bought") & (F.col("sale_count") >= min_sales) & (F.col("amount") > above)
    )
    return running_totals.where(is_suspicious).select(
        "customer_id", "alert_at", "sale_count", "amount"
    )
