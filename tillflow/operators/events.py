"""Parse messages into typed events and serialize them back. All functions support both batch and streaming input."""

import operator
import re
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.columns import with_pushdown_barrier
from tillflow.functions.money import exceeds
from tillflow.functions.times import WIRE_TIME_OPTIONS, parse_time, utc_date
from tillflow.operators.rows import drop_missing, union_by_name, nullify_non_finite
from tillflow.schemas import (
    COMMON_FIELDS,
    EVENT_FIELDS,
    FIELDS_BY_EVENT_TYPE,
    SALE,
    to_ddl,
    event_columns,
)


def decode_payload() -> Column:
    """Return the payload as a string, or null if it is not valid UTF-8."""
    return F.try_validate_utf8(F.col("payload").cast("string"))


def parse_events(
    messages: DataFrame, fields: Iterable[str] = EVENT_FIELDS
) -> DataFrame:
    """Add the given payload fields to each message as columns. Requesting fewer fields makes parsing cheaper.

    Missing or mistyped fields are null. If the payload is not a JSON object, all fields are null.
    """
    columns = event_columns(fields)
    # Filters cannot be pushed below a generator, so each payload is parsed once regardless of downstream predicates.
    return nullify_non_finite(
        messages.select(
            "*", F.inline(F.array(F.from_json(decode_payload(), to_ddl(columns))))
        )
    )


def with_event_time(events: DataFrame) -> DataFrame:
    """Add `event_time`, parsed from the producer's `timestamp`, or null if parsing fails."""
    return events.withColumn(
        "event_time", with_pushdown_barrier(parse_time("timestamp"))
    )


def parse_events_of_type(
    messages: DataFrame, event_type: str, fields: Iterable[str]
) -> DataFrame:
    """Parse the messages that exactly match the given `event_type`."""
    return parse_events(
        prefilter_by_event_type(messages, event_type), ["event_type", *fields]
    ).where(F.col("event_type") == event_type)


def prefilter_by_event_type(messages: DataFrame, *event_types: str) -> DataFrame:
    """Drop messages that cannot match any of `event_types`, using a byte search that is much cheaper than parsing.

    There are no false negatives: JSON encodes letters, digits and `_` either literally or as Unicode escapes, and both
    forms are matched. Other characters have additional encodings, so no filter is applied if an event type has any.
    """
    if not all(
        re.fullmatch(r"\w+", event_type, re.ASCII) for event_type in event_types
    ):
        return messages
    patterns = [f'{event_type}"' for event_type in event_types] + sorted(
        {f"\\u{ord(char) >> 4:03x}" for char in "".join(event_types)}
    )
    return messages.where(
        reduce(
            operator.or_,
            (F.contains("payload", F.lit(pattern.encode())) for pattern in patterns),
        )
    )


def parse_timestamped_events(
    messages: DataFrame, event_type: str, fields: Iterable[str]
) -> DataFrame:
    """Parse events of the given type, dropping those without a valid timestamp."""
    return drop_missing(
        with_event_time(
            parse_events_of_type(messages, event_type, ["timestamp", *fields])
        ),
        "event_time",
    )


def filter_valid_sales(events: DataFrame) -> DataFrame:
    """Return sales with a non-null total, including refunds and free orders."""
    return events.where((F.col("event_type") == SALE) & F.col("total").isNotNull())


def parse_timestamped_sales(messages: DataFrame, *fields: str) -> DataFrame:
    """Parse `total` and any additional `fields` from valid sales that have a valid timestamp."""
    return filter_valid_sales(
        parse_timestamped_events(messages, SALE, ["total", *fields])
    )


def purchases(sales: DataFrame, *required_columns: str) -> DataFrame:
    """Return sales that have a positive total, a customer ID, an event time and all `required_columns`."""
    return drop_missing(sales, "customer_id", "event_time", *required_columns).where(
        exceeds("total", 0)
    )


def archive_events(messages: DataFrame) -> DataFrame:
    """Return all messages, including malformed ones, with the raw payload, parsed fields, and event time and date."""
    events = with_event_time(parse_events(messages.select("message_id", "payload")))
    return events.withColumn("event_date", utc_date("event_time"))


def union_history(history_by_type: Mapping[str, DataFrame]) -> DataFrame:
    """Union history tables keyed by event type, adding each key as the `event_type` column."""
    return union_by_name(
        *(
            df.withColumn("event_type", F.lit(event_type))
            for event_type, df in history_by_type.items()
        )
    )


def encode_events(
    history_by_type: Mapping[str, DataFrame], in_order: bool = False
) -> DataFrame:
    """Serialize each history record to a producer-format JSON `payload` with its type's fields and explicit nulls.

    Set `in_order` to sort by `received_at`, for jobs whose result depends on arrival order.
    """
    payload_dfs = (
        nullify_non_finite(df).select("received_at", _payload(event_type))
        for event_type, df in history_by_type.items()
    )
    encoded = union_by_name(*payload_dfs)
    return (encoded.orderBy("received_at", "payload") if in_order else encoded).select(
        "payload"
    )


def _payload(event_type: str) -> Column:
    derived_fields = {"timestamp": F.col("event_time"), "event_type": F.lit(event_type)}
    fields = [
        derived_fields.get(name, F.col(name)).alias(name)
        for name in (*COMMON_FIELDS, *FIELDS_BY_EVENT_TYPE[event_type])
    ]
    payload_json = F.to_json(
        F.struct(*fields), {**WIRE_TIME_OPTIONS, "ignoreNullFields": "false"}
    )
    return payload_json.cast("binary").alias("payload")
