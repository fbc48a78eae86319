"""Builders for small test input tables. All events, names and malformed payloads are synthetic."""

import json
import math
import random
import uuid
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillflow.schemas import (
    CATALOG_COLUMNS,
    MESSAGE_COLUMNS,
    PRODUCT_VIEW,
    SALE,
    STOCK_UPDATE,
    history_columns,
)

SALE_COLUMNS = history_columns(SALE)
STOCK_COLUMNS = history_columns(STOCK_UPDATE)
VIEW_COLUMNS = history_columns(PRODUCT_VIEW)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(text):
    """Parse a naive UTC datetime. The date defaults to 2025-04-28."""
    return datetime.fromisoformat(text if "-" in text else f"2025-04-28 {text}")


def build_arrow_table(columns, rows):
    """Build an Arrow table from dicts or tuples, filling missing values with null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    return pa.Table.from_pylist(
        [row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows],
        schema,
    )


def create_df(spark, columns, rows):
    return spark.createDataFrame(build_arrow_table(columns, rows))


def add_parquet_file(directory, columns, rows):
    """Add a Parquet file atomically, since a stream may be watching the directory."""
    directory = Path(directory)
    directory.mkdir(parents=True, exist_ok=True)
    name = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(build_arrow_table(columns, rows), directory / f".{name}")
    (directory / f".{name}").rename(directory / name)


def write_dataset(data_dir, messages=(), sales=(), stock=(), views=(), catalog=()):
    """Write all five input tables to `data_dir` and return its path."""
    tables = {
        "topic_messages": (MESSAGE_COLUMNS, messages),
        "sale_events": (SALE_COLUMNS, sales),
        "stock_events": (STOCK_COLUMNS, stock),
        "view_events": (VIEW_COLUMNS, views),
        "product_catalog": (CATALOG_COLUMNS, catalog),
    }
    for name, (columns, rows) in tables.items():
        add_parquet_file(Path(data_dir) / f"{name}.parquet", columns, rows)
    return str(data_dir)


def build_messages(payloads, first_id=0):
    """Build messages with broker times one second apart. Each payload is a dict of fields, raw bytes or None."""
    return [
        {
            "message_id": message_id,
            "topic_shard": 0,
            "shard_offset": message_id,
            "broker_time": at("12:00") + timedelta(seconds=message_id),
            "payload": (
                json.dumps(payload).encode() if isinstance(payload, dict) else payload
            ),
        }
        for message_id, payload in enumerate(payloads, first_id)
    ]


def make_sale_payload(time, total, platform="alpha", **fields):
    return {
        "event_type": SALE,
        "timestamp": at(time).isoformat(),
        "platform": platform,
        "total": total,
        **fields,
    }


def make_stock_payload(time, quantity, product_name="desk", **fields):
    key = {"platform": "alpha", "product_name": product_name, "warehouse": "w"}
    return {
        "event_type": STOCK_UPDATE,
        "timestamp": at(time).isoformat(),
        **key,
        "stock_quantity": quantity,
        **fields,
    }


def generate_edge_case_tables(seed=1):
    """Generate tables with ties, duplicates, nulls, hot keys, near-identical names and boundary values."""
    generator = _EdgeCaseGenerator(seed)
    base_times = [
        at(f"2025-{day} 00:00")
        for day in ("03-03", "03-24", "03-31", "04-07", "04-14", "04-21", "04-28")
    ]
    base_times += [
        at("2025-04-01 03:00"),
        at("2025-04-05 14:00"),
        at("1970-01-01 05:00"),
    ]
    return {
        "messages": generator.messages(900),
        "sales": generator.records(SALE, 500, base_times),
        "stock": generator.records(STOCK_UPDATE, 400, base_times),
        "views": generator.records(PRODUCT_VIEW, 700, base_times),
        "catalog": [
            ("desk", "home", 1.005, 1500.0),
            ("lamp", "home", None, 10.0),
            ("Lamp", None, 5.0, None),
            ("", "", math.nan, math.inf),
            ('27" screen \\ é', "tech", 20.0, 2.0),
            ("\U0001f9f8", "toys", None, None),
            ("never sold", "toys", 1.0, 2.0),
        ],
    }


class _EdgeCaseGenerator:
    _VALUES = {
        "platform": ["alpha"] * 6 + ["beta", "beta", "ALPHA", "alpha ", "", None],
        "product_id": ["L1", "L2", None],
        "product_name": ["desk"] * 5
        + [
            "lamp",
            "lamp",
            "Lamp",
            "",
            '27" screen \\ é',
            "\U0001f9f8",
            "ｚ\nline",
            None,
        ],
        "category": ["home", "home", "home", "tech", "", None],
        "quantity": [1, 1, 2, 3, 5, 12, 0, -1, None],
        "unit_price": [
            1.005,
            2.675,
            0.335,
            10.0,
            10.0,
            1500.0,
            1500.005,
            0.0,
            None,
            math.nan,
            math.inf,
        ],
        "total": [
            1.005,
            5.35,
            10.0,
            20.0,
            1500.0,
            3000.0,
            3000.004,
            5000.0,
            1.25e7,
            0.0,
            0.001,
            -2.675,
        ]
        * 2
        + [None, math.nan, math.inf, -math.inf],
        "customer_id": ["c1"] * 6
        + ["c2", "c2", "c3", "c4", "c5", "C1", "", None, None],
        "region": ["north", "south", "", None],
        "payment_method": ["card", "cash", None],
        "stock_quantity": [0, 0, 0, -2, 1, 9, 10, 24, 25, 300, None],
        "warehouse": ["w1", "w1", "w1", "w2", "", None],
        "session_id": ["s0"] * 20 + [f"s{i}" for i in range(40)] + ["", None],
        "device_type": ["phone", "laptop", None],
        "referrer": ["search", "search", "mail", "ad", "", None],
    }
    _STEPS = [
        timedelta(minutes=minutes)
        for minutes in (-60, -30, -2, -1, 0, 0, 1, 2, 3, 10, 30, 60, 90, 125)
    ]
    _NUDGES = [
        timedelta(microseconds=micros) for micros in (0, 0, 0, 1, -1, 30_000_000)
    ]
    _DELAYS = [
        timedelta(seconds=seconds) for seconds in (0, 0, 0, 1, 120, 180, -75, 90_000)
    ]
    _BROKEN = [
        None,
        b"",
        b"not json",
        b"[]",
        b'[{"event_type": "sale"}]',
        b'{"event_type": "sale", "to',
    ]
    _BROKEN += [b"\xff\xfe", b"{}"]
    _MISTAKES = [
        {"total": "12.5"},
        {"quantity": 1.5},
        {"stock_quantity": "3"},
        {"event_type": "SALE"},
        {"timestamp": "2025-04-31T09:00:00"},
        {"timestamp": 1745900000000},
        {"timestamp": ""},
        {"event_id": 17},
        {
            "Total": 9000.0,
            "extra": {"total": 9999.0, "event_type": "sale"},
            "tags": ["sale"],
            "trial": False,
        },
    ]

    def __init__(self, seed):
        self._random = random.Random(seed)

    def records(self, event_type, count, base_times):
        rows = [self._record(event_type, count, base_times) for _ in range(count)]
        return rows + self._random.choices(rows, k=count // 10)

    def messages(self, count):
        choice = self._random.choice
        base_times = [
            at("00:00") + timedelta(hours=hours)
            for hours in (2, 12, 24, 27, 36, 48, 60)
        ]
        arrivals = []
        for event_type in self._random.choices(
            [SALE, STOCK_UPDATE, PRODUCT_VIEW], weights=[3, 2, 1], k=count
        ):
            record = self._record(event_type, count, base_times)
            payload = (
                choice(self._BROKEN)
                if self._random.random() < 0.04
                else self._payload(event_type, record)
            )
            arrivals.append((record["received_at"], payload))
        arrivals += [
            (time + choice(self._DELAYS), payload)
            for time, payload in arrivals[: count // 10]
        ]
        offsets, messages = [60, 2**40], []
        for message_id, (time, payload) in enumerate(arrivals):
            shard = choice([0, 0, 0, 1])
            offsets[shard] += choice([1] * 20 + [0, 2, 3, 64, 500])
            messages.append(
                dict(
                    zip(
                        MESSAGE_COLUMNS,
                        (message_id, shard, offsets[shard], time, payload),
                    )
                )
            )
        return messages

    def _record(self, event_type, id_count, base_times):
        choice = self._random.choice
        time = choice(base_times) + choice(self._STEPS) + choice(self._NUDGES)
        record = {
            name: choice(self._VALUES[name])
            for name in history_columns(event_type)
            if name in self._VALUES
        }
        return {
            **record,
            "event_id": (
                None
                if self._random.random() < 0.08
                else f"e{self._random.randrange(2 * id_count)}"
            ),
            "event_time": None if self._random.random() < 0.03 else time,
            "received_at": time + choice(self._DELAYS),
        }

    def _payload(self, event_type, record):
        fields = {
            name: value
            for name, value in record.items()
            if not isinstance(value, datetime)
            and not (isinstance(value, float) and not math.isfinite(value))
        }
        fields["event_type"] = event_type
        if time := record["event_time"]:
            local_time = time.replace(tzinfo=UTC).astimezone(
                timezone(timedelta(hours=-3))
            )
            timestamp_variants = [
                time.isoformat(),
                time.isoformat(" "),
                f"{time.isoformat()}Z",
                local_time.isoformat(),
            ]
            fields["timestamp"] = self._random.choice(timestamp_variants)
        if self._random.random() < 0.1:
            fields.update(self._random.choice(self._MISTAKES))
        text = json.dumps(
            fields,
            ensure_ascii=self._random.random() < 0.5,
            indent=self._random.choice([None, None, 1]),
        )
        if self._random.random() < 0.05:
            text = text.replace('"sale"', '"s\\u0061le"').replace(
                "stock_update", "stock\\u005Fupdate"
            )
        return text.encode()
