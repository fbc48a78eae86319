"""Schema and partitioning of every lake table, keyed by table name."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.times import parse_time, utc_date
from tillflow.operators.products import latest_totals
from tillflow.operators.revenue import add_up_days
from tillflow.operators.rows import CHANGE_COLUMN, net_changes
from tillflow.operators.stock import newest_levels
from tillflow.schemas import (
    EVENT_FIELDS,
    FIELDS_BY_EVENT_TYPE,
    STOCK_KEY,
    Columns,
    event_columns,
    history_columns,
)


@dataclass(frozen=True)
class Partitioning:
    """A table's partition column and the expression that derives it."""

    name: str
    data_type: str
    value: Callable[[], Column]


@dataclass(frozen=True)
class TableLayout:
    """A table's schema and storage configuration."""

    columns: Columns
    partitioning: Partitioning | None = None
    append_only: bool = False
    """Whether a single stream is the table's only writer, so Spark's built-in file sink is sufficient."""
    format: str | None = None
    """File format required by the table's readers. Overrides the lake's default format."""
    fold: Callable[[DataFrame], DataFrame] | None = None
    """Merge function for tables whose writers append changes. Drops superseded rows from any subset of the table."""
    present: Callable[[DataFrame], DataFrame] | None = None
    """Read-time transform of the merged rows, for tables that are exposed differently from how they are stored."""


def _changelog_layout(columns: Columns, partitioning: Partitioning) -> TableLayout:
    """Build a changelog table layout, where a row is updated by appending a retraction and a replacement."""
    return TableLayout(
        {**columns, CHANGE_COLUMN: "bigint"},
        partitioning,
        fold=net_changes,
        present=lambda df: df.drop(CHANGE_COLUMN),
    )


def _partition_by_date(name: str) -> Partitioning:
    return Partitioning(name, "date", lambda: F.col(name))


def _partition_by_utc_date(timestamp_column: str, name: str) -> Partitioning:
    return Partitioning(name, "date", lambda: utc_date(timestamp_column))


def _timestamp_columns(*names: str) -> Columns:
    return dict.fromkeys(names, "timestamp")


def _bigint_columns(*names: str) -> Columns:
    return dict.fromkeys(names, "bigint")


def _double_columns(*names: str) -> Columns:
    return dict.fromkeys(names, "double")


def _string_columns(*names: str) -> Columns:
    return dict.fromkeys(names, "string")


def _baseline_columns(measure: str) -> Columns:
    return _double_columns(f"{measure}_center", f"{measure}_spread")


_BY_WINDOW_DATE = _partition_by_utc_date("window_start", "window_date")
_BY_EVENT_DATE = _partition_by_utc_date("event_time", "event_date")
_BY_ARRIVAL_DATE = _partition_by_utc_date("broker_time", "arrival_date")

_ARRIVAL_COLUMNS = {"message_id": "bigint", "broker_time": "timestamp"}
_PLATFORM_WINDOW_COLUMNS = {
    "platform": "string",
    **_timestamp_columns("window_start", "window_end"),
}
_REVENUE_WINDOW_COLUMNS = {**_PLATFORM_WINDOW_COLUMNS, "total_revenue": "double"}
_REGIONAL_WINDOW_COLUMNS = {
    "region": "string",
    **_REVENUE_WINDOW_COLUMNS,
    "sale_count": "bigint",
}
_STOCK_READING_COLUMNS = event_columns([*STOCK_KEY, "stock_quantity"])
_VISIT_COLUMNS = {
    **_string_columns("customer_id", "platform"),
    **_timestamp_columns("first_view_at", "last_view_at"),
    "view_count": "bigint",
}
_VISITOR_PRODUCT_COLUMNS = _string_columns("customer_id", "platform", "product_name")
_HISTORY_COLUMNS = {
    name: data_type
    for event_type in FIELDS_BY_EVENT_TYPE
    for name, data_type in history_columns(event_type).items()
}

# Serving tables read by dashboards.
SERVING_LAYOUTS = {
    "sales_realtime": TableLayout(
        _REVENUE_WINDOW_COLUMNS, _BY_WINDOW_DATE, append_only=True
    ),
    "alerts": TableLayout(
        _string_columns("timestamp", "platform", "alert_type", "message", "event_id"),
        Partitioning("alert_date", "date", lambda: utc_date(parse_time("timestamp"))),
        append_only=True,
    ),
    # A day's incremental loads and its rollup (null `last_load`) are stored separately and merged into one row on read.
    "sales_daily": TableLayout(
        {
            "platform": "string",
            "sale_date": "date",
            "total_revenue": "double",
            "sale_count": "bigint",
            "last_load": "int",
        },
        _partition_by_date("sale_date"),
        present=add_up_days,
    ),
    "stock_levels": TableLayout(
        {**_STOCK_READING_COLUMNS, "updated_at": "timestamp", "event_id": "string"},
        fold=newest_levels,
    ),
    "raw_events": TableLayout(
        {
            "message_id": "bigint",
            "payload": "binary",
            **EVENT_FIELDS,
            "event_time": "timestamp",
            "event_date": "date",
        },
        _partition_by_date("event_date"),
        append_only=True,
    ),
}

# Output tables of the other jobs.
_RESULT_LAYOUTS = {
    "sales_sliding": TableLayout(
        _REVENUE_WINDOW_COLUMNS, _BY_WINDOW_DATE, append_only=True
    ),
    "sales_deduplicated": TableLayout(
        {**_REVENUE_WINDOW_COLUMNS, "sale_count": "bigint"}, _BY_WINDOW_DATE
    ),
    "regional_hours": TableLayout(_REGIONAL_WINDOW_COLUMNS, append_only=True),
    "regional_days": TableLayout(_REGIONAL_WINDOW_COLUMNS, append_only=True),
    "category_hours": TableLayout(
        {
            "category": "string",
            "hour_start": "timestamp",
            "total_revenue": "double",
            **_bigint_columns("sale_count", "unlisted_count"),
        },
        _partition_by_utc_date("hour_start", "sale_date"),
    ),
    "product_leaderboard": TableLayout(
        {
            "platform": "string",
            "sale_date": "date",
            "place": "int",
            "product": "string",
            "revenue": "double",
        },
        _partition_by_date("sale_date"),
    ),
    "dashboard_updates": TableLayout(_string_columns("message"), format="text"),
    "rule_alerts": TableLayout(
        {
            **_ARRIVAL_COLUMNS,
            **_string_columns("alert_type", "event_id", "platform", "message"),
        },
        _BY_ARRIVAL_DATE,
        append_only=True,
    ),
    "stock_transition_alerts": TableLayout(
        {
            "message_id": "bigint",
            **_string_columns(*STOCK_KEY, "alert_type"),
            "stock_quantity": "int",
            **_timestamp_columns("event_time"),
        },
        _BY_EVENT_DATE,
    ),
    "velocity_alerts": _changelog_layout(
        {
            "customer_id": "string",
            "alert_at": "timestamp",
            "sale_count": "bigint",
            "amount": "double",
        },
        _partition_by_utc_date("alert_at", "alert_date"),
    ),
    "platform_silences": TableLayout(
        {
            "platform": "string",
            **_timestamp_columns("silent_from", "resumed_at"),
            "silent_seconds": "bigint",
        }
    ),
    "quarantine": TableLayout(
        {
            **_ARRIVAL_COLUMNS,
            **_string_columns("reason", "event_id", "event_type"),
            "payload": "binary",
        },
        _BY_ARRIVAL_DATE,
    ),
    "accepted_events": TableLayout(
        {"message_id": "bigint", **EVENT_FIELDS, "event_time": "timestamp"},
        _BY_EVENT_DATE,
    ),
    "event_history": TableLayout(
        {"event_type": "string", **_HISTORY_COLUMNS, "event_date": "date"},
        _BY_EVENT_DATE,
    ),
    "stock_snapshots": TableLayout(
        {
            "snapshot_date": "date",
            **_STOCK_READING_COLUMNS,
            "days_since_reading": "int",
        },
        _partition_by_date("snapshot_date"),
    ),
    "live_audience": TableLayout(
        {
            **_PLATFORM_WINDOW_COLUMNS,
            **_bigint_columns("view_count", "active_sessions"),
        },
        _BY_WINDOW_DATE,
        append_only=True,
    ),
    "audience_sketches": TableLayout(
        {
            "platform": "string",
            "view_date": "date",
            "view_count": "bigint",
            "customers": "binary",
        },
        Partitioning("view_month", "date", lambda: F.trunc("view_date", "month")),
    ),
    "customer_visits": _changelog_layout(
        {**_VISIT_COLUMNS, "product_count": "bigint"},
        _partition_by_utc_date("last_view_at", "visit_date"),
    ),
    "view_outcomes": _changelog_layout(
        {**_VISITOR_PRODUCT_COLUMNS, **_timestamp_columns("viewed_at", "bought_at")},
        _partition_by_utc_date("viewed_at", "view_date"),
    ),
    "customer_profiles": TableLayout(
        {
            "customer_id": "string",
            **_timestamp_columns("first_seen", "last_seen"),
            **_bigint_columns("view_count", "anonymous_views"),
            "top_category": "string",
            "sale_count": "bigint",
            "revenue": "double",
        }
    ),
    "clean_sales": TableLayout(
        {
            "event_id": "string",
            "event_time": "timestamp",
            **_string_columns(
                "platform",
                "product_name",
                "category",
                "region",
                "customer_id",
                "payment_method",
            ),
            **event_columns(["quantity", "unit_price", "total"]),
            "respelled": "boolean",
        },
        _BY_EVENT_DATE,
    ),
    "product_categories": TableLayout(
        {
            "product_name": "string",
            **_timestamp_columns("valid_from", "valid_to"),
            "category": "string",
            "revenue": "double",
        }
    ),
    "product_norms": TableLayout(
        {
            "product_name": "string",
            **_baseline_columns("unit_price"),
            **_baseline_columns("quantity"),
        }
    ),
    "customer_norms": TableLayout(
        {"customer_id": "string", **_baseline_columns("total")}
    ),
    "sale_scores": TableLayout(
        {
            "message_id": "bigint",
            **event_columns(
                [
                    "event_id",
                    "platform",
                    "product_name",
                    "customer_id",
                    "quantity",
                    "unit_price",
                    "total",
                ]
            ),
            **_double_columns(
                "price_score",
                "quantity_score",
                "spend_score",
                "arithmetic_score",
                "anomaly_score",
            ),
            "reason": "string",
            "needs_review": "boolean",
            "broker_time": "timestamp",
        },
        _BY_ARRIVAL_DATE,
    ),
}

# State that streaming jobs persist between micro-batches.
_STATE_LAYOUTS = {
    "counted_sales": TableLayout(
        {
            **_ARRIVAL_COLUMNS,
            **_string_columns("event_id", "platform"),
            "window_start": "timestamp",
            "total": "double",
        },
        _BY_ARRIVAL_DATE,
    ),
    "product_days": TableLayout(
        {
            "platform": "string",
            "sale_date": "date",
            "product": "string",
            "revenue": "double",
            "sale_count": "bigint",
        },
        _partition_by_date("sale_date"),
        fold=latest_totals,
    ),
    "platform_activity": TableLayout(
        {"platform": "string", **_timestamp_columns("first_seen", "last_seen")}
    ),
    "platform_revenue": TableLayout({"platform": "string", "revenue": "double"}),
    "customer_purchases": TableLayout(
        {
            **_string_columns("customer_id", "event_id"),
            "event_time": "timestamp",
            "total": "double",
        },
        _BY_EVENT_DATE,
    ),
    "visit_views": TableLayout(
        {**_VISITOR_PRODUCT_COLUMNS, "event_time": "timestamp"}, _BY_EVENT_DATE
    ),
    "product_touches": TableLayout(
        {**_VISITOR_PRODUCT_COLUMNS, "event_time": "timestamp", "is_sale": "boolean"},
        _BY_EVENT_DATE,
    ),
}

LAYOUTS = {**SERVING_LAYOUTS, **_RESULT_LAYOUTS, **_STATE_LAYOUTS}
