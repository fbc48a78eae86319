"""Event schemas for topic messages and the history tables."""

from collections.abc import Iterable, Mapping

Columns = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types."""

SALE = "sale"
STOCK_UPDATE = "stock_update"
PRODUCT_VIEW = "product_view"

# Every field that a producer may include in a message.
EVENT_FIELDS: Columns = {
    "event_id": "string",
    "timestamp": "string",
    "platform": "string",
    "event_type": "string",
    "product_id": "string",
    "product_name": "string",
    "category": "string",
    "quantity": "int",
    "unit_price": "double",
    "total": "double",
    "customer_id": "string",
    "region": "string",
    "payment_method": "string",
    "stock_quantity": "int",
    "warehouse": "string",
    "session_id": "string",
    "device_type": "string",
    "referrer": "string",
}

# Fields common to all messages, and the additional fields for each event type.
COMMON_FIELDS = (
    "event_id",
    "timestamp",
    "platform",
    "event_type",
    "product_id",
    "product_name",
)
FIELDS_BY_EVENT_TYPE = {
    SALE: (
        "quantity",
        "unit_price",
        "total",
        "customer_id",
        "region",
        "payment_method",
    ),
    STOCK_UPDATE: ("category", "stock_quantity", "warehouse"),
    PRODUCT_VIEW: (
        "category",
        "customer_id",
        "session_id",
        "device_type",
        "referrer",
        "region",
    ),
}

MESSAGE_COLUMNS: Columns = {
    "message_id": "bigint",
    "topic_shard": "int",
    "shard_offset": "bigint",
    "broker_time": "timestamp",
    "payload": "binary",
}
ARRIVAL_ORDER = ("broker_time", "message_id")

CATALOG_COLUMNS: Columns = {
    "product_name": "string",
    "category": "string",
    "price_min": "double",
    "price_max": "double",
}

# Composite key that identifies a stock level.
STOCK_KEY = ("platform", "product_name", "warehouse")


def event_columns(names: Iterable[str]) -> Columns:
    """Map the given event fields to their Spark SQL types."""
    return {name: EVENT_FIELDS[name] for name in names}


def history_columns(event_type: str) -> Columns:
    """Return the history table schema for an event type."""
    payload_columns = event_columns(
        ["platform", "product_id", "product_name", *FIELDS_BY_EVENT_TYPE[event_type]]
    )
    return {
        "event_id": "string",
        "event_time": "timestamp",
        **payload_columns,
        "received_at": "timestamp",
    }


def to_ddl(columns: Columns) -> str:
    """Format the columns as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
