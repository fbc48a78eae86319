"""Query tests on small inputs, with hand-computed results covering ties, nulls and boundary conditions."""

import json
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from tests.builders import (
    build_messages,
    at,
    make_sale_payload,
    make_stock_payload,
    write_dataset,
)
from tests.comparison import assert_same_rows
from tillflow.plans.registry import discover_queries

EXAMPLES = {}
LAST_MONDAY = date(2025, 4, 21)
SUNDAY = date(2025, 4, 27)
MONDAY = date(2025, 4, 28)


def example(name, expected, columns=None, options=None, **tables):
    """Register a query's input tables and expected rows. All columns are compared unless `columns` is given."""
    EXAMPLES[name] = tables, options or {}, columns, expected


def make_event(time, **fields):
    defaults = {"platform": "alpha", "product_name": "desk", "received_at": at("12:00")}
    return {**defaults, "event_time": time and at(time), **fields}


def sale(time, total=1.0, **fields):
    return make_event(time, total=total, **fields)


def reading(time, quantity, warehouse="w", **fields):
    return make_event(time, stock_quantity=quantity, warehouse=warehouse, **fields)


def build_timed_messages(*arrivals):
    """Build messages from (broker time, payload) pairs."""
    messages = build_messages(payload for _, payload in arrivals)
    return [
        {**message, "broker_time": at(time)}
        for message, (time, _) in zip(messages, arrivals)
    ]


# Revenue
example(
    "revenue_cube",
    sales=[
        sale(None, 10.0, region="north", customer_id="c"),
        sale(None, -4.0, customer_id="c"),
        sale(None, None),
    ],
    columns=[
        "rolled_up",
        "region",
        "revenue",
        "sale_count",
        "customer_count",
        "average_ticket",
    ],
    expected=[
        *((grouping_id, "north", 10.0, 1, 1, 10.0) for grouping_id in (0, 1, 4, 5)),
        *((grouping_id, None, -4.0, 1, 1, -4.0) for grouping_id in (0, 1, 4, 5)),
        *((grouping_id, None, 6.0, 2, 1, 3.0) for grouping_id in (2, 3, 6, 7)),
    ],
)
example(
    "daily_revenue_trend",
    options={"first": date(2025, 3, 31), "last": date(2025, 4, 2)},
    sales=[
        sale("2025-03-25 12:00", 70.0),
        sale("2025-04-01 02:59", 7.0),
        sale("2025-04-01 03:00", 14.0),
    ],
    expected=[
        ("alpha", date(2025, 3, 31), 7.0, 11.0, 7.0, 77.0),
        ("alpha", date(2025, 4, 1), 14.0, 3.0, -56.0, 14.0),
        ("alpha", date(2025, 4, 2), 0.0, 3.0, 0.0, 14.0),
    ],
)
example(
    "revenue_anomaly_alerts",
    options={"first": SUNDAY, "last": SUNDAY},
    # A baseline of one 14 and thirteen zeros has mean 1 and variance 14. The earlier 11:00 sale falls one day outside
    # the lookback window, so that hour's baseline has zero variance.
    sales=[
        sale(f"2025-04-{time}", 14.0) for time in ("13 09:00", "13 10:00", "12 11:00")
    ]
    + [
        sale("2025-04-27 09:59", 15.0),
        sale("2025-04-27 10:00", 12.0),
        sale("2025-04-27 11:00", 999.0),
    ],
    expected=[
        ("alpha", at("2025-04-27 09:00"), 15.0, 1.0, math.sqrt(14), math.sqrt(14))
    ],
)
example(
    "high_ticket_threshold_review",
    sales=[
        sale(None, total)
        for total in (-5.0, 1.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 3000.0, 3000.004, None)
    ],
    expected=[("alpha", 10, 3.0, 3000.0, 3000.004, 3000.004, 1, 3000.0)],
)

# Stock and alerts

example(
    "stream_low_stock_transitions",
    messages=build_messages(
        make_stock_payload(time, quantity)
        for time, quantity in [
            ("10:00", 9),
            ("10:01", 3),
            ("10:01", 50),
            ("09:00", 50),
            ("10:02", 10),
            ("10:03", -1),
        ]
    ),
    columns=["message_id", "alert_type", "stock_quantity"],
    expected=[(0, "LOW_STOCK", 9), (4, "RESTOCKED", 10), (5, "LOW_STOCK", -1)],
)
example(
    "stream_platform_silence",
    messages=build_timed_messages(
        *((time, {"platform": "alpha"}) for time in ("10:00", "10:30", "11:00:01.9")),
        ("11:31", b"junk"),
    ),
    expected=[
        ("alpha", at("10:30"), at("11:00:01.9"), 1801),
        ("alpha", at("11:00:01.9"), None, 1858),
    ],
)
example(
    "merge_alert_feeds",
    stock=[reading(None, 9), reading(None, 9), reading(None, 10), reading(None, None)],
    sales=[sale(None, 3000.0), sale(None, 3000.004, customer_id="c"), sale(None, None)],
    columns=["alert_type", "stock_quantity", "warehouse", "total", "customer_id"],
    expected=[
        *[("LOW_STOCK", 9, "w", None, None)] * 2,
        ("HIGH_TICKET", None, None, 3000.004, "c"),
    ],
)
example(
    "report_alerts_by_date",
    messages=build_messages(
        make_stock_payload("10:00", 1, timestamp=time)
        for time in (
            "2025-04-28T23:59:59",
            "2025-04-28T21:00:00-03:00",
            "2025-04-30 23:59:59",
        )
        + ("2025-05-01T00:00:00", "")
    ),
    columns=["alert_date", "timestamp"],
    expected=[
        (date(2025, 4, 29), "2025-04-28T21:00:00-03:00"),
        (date(2025, 4, 30), "2025-04-30 23:59:59"),
    ],
)
example(
    "active_low_stock_alerts",
    stock=[
        reading("08:00", 1),
        reading("09:00", 10),
        reading("10:00", 9),
        reading("10:00", 9),
    ]
    + [
        reading("11:00", 99),
        reading("11:00", 2, event_id="a"),
        reading("11:00", 3, "x"),
        reading("11:00", 30, "x"),
    ],
    expected=[("alpha", "desk", "w", 2, at("11:00"), at("10:00"), 2, 1)],
)
example(
    "oversold_sales",
    stock=[reading("10:00", 5), reading("11:00", -2, "x")],
    sales=[
        sale("09:59", quantity=99),
        sale("10:00", quantity=6),
        sale("10:30", quantity=5),
    ]
    + [sale("11:00", quantity=4)] * 2,
    columns=["event_time", "quantity", "known_stock"],
    expected=[(at("10:00"), 6, 5), (at("11:00"), 4, 3), (at("11:00"), 4, 3)],
)
example(
    "stock_days_of_cover",
    stock=[
        reading("2025-04-27 10:00", 6),
        reading("2025-04-27 10:00", -3, "x"),
        reading("00:00", 500),
    ]
    + [reading("2025-04-01 10:00", 4, product_name="lamp")],
    sales=[sale("2025-03-30 23:59", quantity=50), sale("2025-03-31 00:00", quantity=8)]
    + [sale("2025-04-10 10:00", quantity=-1), sale("00:00", quantity=50)],
    expected=[("alpha", "desk", 6, 8, 21.0), ("alpha", "lamp", 4, 0, None)],
)
example(
    "stockout_lost_views",
    # The 11:00 readings are a transfer between warehouses, not a stockout.
    stock=[reading("09:00", 0), reading("10:00", 5), reading("11:00", 0)]
    + [reading("11:00", 5, "x"), reading("12:00", -1, "x")],
    views=[
        make_event(time, customer_id="c")
        for time in ("08:59", "09:00", "09:00", "10:00", "11:00")
    ]
    + [make_event("09:30")],
    expected=[
        ("alpha", "desk", at("09:00"), at("10:00"), 3, 1),
        ("alpha", "desk", at("12:00"), None, 0, 0),
    ],
)
example(
    "stock_levels_version_diff",
    stock=[
        reading("10:00", 5, name, received_at=at("2025-04-20 23:59"))
        for name in ("same", "stale", "newer")
    ]
    + [
        reading("10:00", 5, "same"),
        reading("09:00", 7, "stale"),
        reading("11:00", 5, "newer"),
    ]
    + [reading("08:00", 0, "first", received_at=at("2025-04-21 00:00"))],
    expected=[
        ("alpha", "desk", "newer", "update", 5, 5, at("10:00"), at("11:00")),
        ("alpha", "desk", "first", "insert", None, 0, None, at("08:00")),
    ],
)

# Data quality

VALID_PAYLOAD = make_sale_payload("10:00", 0, "", event_id="e", product_name="")
example(
    "quarantine_messages",
    messages=build_messages(
        [
            VALID_PAYLOAD,
            b"[]",
            {},
            {**VALID_PAYLOAD, "event_id": None, "platform": None},
            {**VALID_PAYLOAD, "timestamp": "2025-04-31T10:00:00"},
            {**VALID_PAYLOAD, "platform": None, "total": None},
            {**VALID_PAYLOAD, "product_name": None},
            {**VALID_PAYLOAD, "total": "1"},
            {**VALID_PAYLOAD, "event_type": "stock_update", "stock_quantity": 1.5},
        ]
    ),
    columns=["message_id", "reason"],
    expected=list(
        enumerate(
            "unreadable unknown_type no_event_id bad_time no_platform no_product no_total no_stock_quantity".split(),
            1,
        )
    ),
)
example(
    "recover_quarantined_messages",
    messages=build_messages(
        [
            VALID_PAYLOAD,
            json.dumps(
                [{**VALID_PAYLOAD, "event_type": " SALE ", "total": "-1.5e1"}]
            ).encode(),
            json.dumps([VALID_PAYLOAD, VALID_PAYLOAD]).encode(),
            json.dumps({**VALID_PAYLOAD, "timestamp": 1745834400000})
            .replace('"total": 0', '"Total": "7"')
            .encode(),
            {**VALID_PAYLOAD, "total": None, "Total": 7},
            {**VALID_PAYLOAD, "total": "07"},
            {
                **VALID_PAYLOAD,
                "event_type": "stock_update",
                "Stock_quantity": "3",
                "timestamp": "28/04/2025 08:15:00",
            },
            {**VALID_PAYLOAD, "event_type": "stock_update", "stock_quantity": "3.5"},
            {**VALID_PAYLOAD, "timestamp": "31/04/2025 08:15:00"},
        ]
    ),
    columns=[
        "message_id",
        "recovered",
        "event_type",
        "event_time",
        "total",
        "stock_quantity",
    ],
    expected=[
        (1, True, "sale", at("10:00"), -15.0, None),
        (3, True, "sale", at("10:00"), 7.0, None),
        (6, True, "stock_update", at("08:15"), 0.0, 3),
        *(
            (message_id, False, None, None, None, None)
            for message_id in (2, 4, 5, 7, 8)
        ),
    ],
)
example(
    "clean_sales_table",
    catalog=[("Café", "food"), ("CAFÉ ", "drink")],
    sales=[
        sale("10:00", 9.0, event_id="a", platform="STRASSE", received_at=at("11:00")),
        sale(
            "10:00",
            1.0,
            event_id="a",
            platform="straße",
            product_name=" cafe\u0301",
            region="north",
        ),
        sale("10:00", 2.0, event_id="b", platform="STRASSE", region=" "),
        sale("10:00", None, event_id="b"),
        sale("10:00", 3.0, platform="straße", product_name="cafe", region="North"),
    ],
    columns=["total", "platform", "product_name", "category", "region", "respelled"],
    expected=[
        (1.0, "straße", "CAFÉ ", "drink", "North", True),
        (2.0, "straße", "desk", None, None, True),
        (3.0, "straße", "cafe", None, "North", False),
    ],
)
example(
    "line_total_audit",
    sales=[
        sale(None, total, quantity=quantity, unit_price=price)
        for quantity, price, total in [
            (3, 0.335, 1.005),
            (-3, 0.335, -1.0),
            (None, 2.0, None),
            (2, 2.0, None),
        ]
    ],
    columns=["line_total", "difference", "finding"],
    expected=[
        (-1.01, 0.01, "mismatch"),
        (None, None, "not_computable"),
        (4.0, None, "missing_total"),
    ],
)
example(
    "price_outlier_sales",
    catalog=[("desk", "home", 9.0, None)],
    sales=[
        sale(None, unit_price=price) for price in (8.99, 9.0, 10.0, 11.0, 20.0, 20.01)
    ]
    + [
        sale(None, unit_price=price, product_name="lamp")
        for price in (1.0, 4.0, 4.0, None)
    ],
    columns=[
        "product_name",
        "unit_price",
        "median_price",
        "lower_bound",
        "upper_bound",
        "direction",
    ],
    expected=[
        ("desk", 8.99, 10.0, 9.0, 20.0, "low"),
        ("desk", 20.01, 10.0, 9.0, 20.0, "high"),
        ("lamp", 1.0, 4.0, 2.0, 8.0, "low"),
    ],
)

# Products

example(
    "weekly_category_top_products",
    options={"places": 2},
    catalog=[
        ("a", "home"),
        ("b", "home"),
        ("c", "home"),
        ("d", "home"),
        ("desk", None),
    ],
    sales=[sale("2025-04-27 23:59", 5.0, product_name=name) for name in "cba"]
    + [
        sale("00:00", 9.0, product_name="c"),
        sale("00:00", -1.0, product_name="d"),
        sale("00:00", 99.0),
    ],
    expected=[
        (LAST_MONDAY, "home", 1, "a", 5.0, None),
        (LAST_MONDAY, "home", 2, "b", 5.0, None),
        (MONDAY, "home", 1, "c", 9.0, 3),
        (MONDAY, "home", 2, "d", -1.0, None),
    ],
)
example(
    "product_abc_classes",
    sales=[
        sale(None, total, product_name=name)
        for name, total in zip("abdcef", (80.0, 10.0, 5.0, 5.0, 0.0, -3.0))
    ],
    expected=[
        ("a", 80.0, 1, 0.8, "A"),
        ("b", 10.0, 2, 0.9, "B"),
        ("c", 5.0, 3, 0.95, "B"),
        ("d", 5.0, 4, 1.0, "C"),
    ],
)
example(
    "platform_price_gaps",
    sales=[
        sale(time, platform=platform, unit_price=price, quantity=quantity)
        for platform, time, price, quantity in [
            ("a", "09:00", 1.0, 1),
            ("a", "10:00", 9.0, 1),
            ("a", "10:00", 7.004, 1),
            ("b", "10:00", 7.0, 1),
            ("c", "10:00", 2.5, 1),
            ("c", "11:00", 99.0, -1),
            ("d", "2025-04-27 23:59", 3.0, 1),
        ]
    ],
    expected=[("desk", MONDAY, 3, "c", 2.5, "a", 7.0, 4.5)],
)
example(
    "product_conversion",
    views=[
        make_event("10:00", customer_id=customer)
        for customer in ("at once", "at once", "before", "refund", None)
    ],
    sales=[sale("10:00", customer_id="at once"), sale("09:59", customer_id="before")]
    + [
        sale("11:00", -1.0, customer_id="refund"),
        sale("11:00", platform="beta", customer_id="before"),
    ],
    expected=[
        ("alpha", "desk", 5, 2, 3, 2, 1, 1 / 3),
        ("beta", "desk", 0, 1, 0, 1, 0, None),
    ],
)
example(
    "product_category_history",
    views=[
        make_event(time, category="home")
        for time in ("09:00", "10:00", "11:00", "12:00")
    ],
    stock=[reading("11:00", 1, category="tech")],
    sales=[sale("08:59", 1.0), sale("09:00", 2.0), sale("11:00", 4.0), sale(None, 8.0)],
    expected=[
        ("desk", at("09:00"), at("11:00"), "home", 2.0),
        ("desk", at("11:00"), at("12:00"), "tech", 4.0),
        ("desk", at("12:00"), None, "home", 0.0),
    ],
)
example(
    "price_elasticity",
    catalog=[("desk", "home", 1.0, 2.0), ("sofa", "home"), ("toy", "toys")],
    # Doubling the price quarters the quantity for both home products, despite their different price levels.
    sales=[
        sale(None, product_name=name, unit_price=price, quantity=quantity)
        for name, price, quantity in [
            *[("desk", 1.0, 4), ("desk", 2.0, 1), ("desk", 2.01, 50)],
            *[("sofa", 100.0, 8), ("sofa", 200.0, 2)],
            *[("toy", 5.0, 1), ("toy", 5.0, 2)],
        ]
    ],
    expected=[("home", 4, 2, -2.0), ("toys", 2, 1, None)],
)
example(
    "frequent_product_sets",
    sales=[
        sale("10:00", customer_id=customer, product_name=name)
        for customer in "xyz"
        for name in "cbaa"
    ]
    + [sale("2025-04-27 23:59", customer_id="x", product_name=name) for name in "ad"]
    + [
        sale("10:00", 0.0, customer_id=customer, product_name="d") for customer in "xyz"
    ],
    expected=[
        (("a", "b"), 2, 3, 1.0),
        (("a", "c"), 2, 3, 1.0),
        (("b", "c"), 2, 3, 4 / 3),
        (("a", "b", "c"), 3, 3, 4 / 3),
    ],
)

# Customers

example(
    "customer_rfm_scores",
    sales=[
        sale("00:00", 5.0, customer_id="a"),
        sale("2025-04-27 23:59", 5.0, customer_id="b"),
    ]
    + [sale("2025-04-18 10:00", 4.0, customer_id="c")] * 2
    + [sale("2025-04-30 10:00", -1.0, customer_id="c"), sale("2025-04-30 10:00")],
    expected=[
        ("a", 0, 1, 5.0, 4, 1, 1),
        ("b", 1, 1, 5.0, 2, 1, 1),
        ("c", 10, 2, 8.0, 1, 4, 4),
    ],
)
example(
    "cohort_retention",
    sales=[sale("2025-04-27 23:59", customer_id=customer) for customer in "ab"]
    + [sale("00:00", 2.0, customer_id=customer) for customer in "aac"]
    + [sale("00:00", 0.0, customer_id="b")],
    expected=[
        (LAST_MONDAY, 0, 2, 2, 1.0, 2.0),
        (LAST_MONDAY, 1, 2, 1, 0.5, 4.0),
        (MONDAY, 0, 1, 1, 1.0, 2.0),
    ],
)
example(
    "rolling_active_customers",
    views=[
        make_event(f"2025-04-{day} 10:00", customer_id=name)
        for day, name in [("01", "a"), ("07", "b"), ("08", "b")]
    ],
    sales=[sale(f"2025-04-{day} 10:00", None, customer_id="c") for day in (28, 28, 29)]
    + [sale("2025-04-30 10:00")],
    expected=[
        ("alpha", date(2025, 4, day), *counts)
        for day, *counts in [
            (1, 1, 1, 1, 1),
            (7, 1, 2, 2, 1),
            (8, 1, 1, 2, 0),
            (28, 1, 1, 3, 1),
            (29, 1, 1, 2, 0),
        ]
    ],
)
example(
    "session_traffic_report",
    views=[
        make_event(
            "2025-04-27 23:59:59.5", session_id="long", event_id="b", referrer="ad"
        ),
        make_event(
            "2025-04-27 23:59:59.5", session_id="long", event_id="a", referrer="mail"
        ),
        make_event("00:00:10", session_id="long", customer_id="c"),
        *[make_event("2025-04-27 10:00", session_id="resent", referrer="mail")] * 2,
        make_event("10:00"),
    ],
    expected=[(SUNDAY, "mail", None, 2, 1, 1, 4, 5.25)],
)
example(
    "last_touch_attribution",
    views=[
        make_event(
            "2025-04-21 10:00", customer_id="c", event_id="a", referrer="search"
        ),
        make_event(
            "2025-04-21 10:00",
            customer_id="c",
            event_id="b",
            referrer="ad",
            device_type="phone",
        ),
        make_event("09:00", customer_id="c"),
        make_event("09:00", customer_id="c", referrer="mail", platform="beta"),
    ],
    sales=[sale("2025-04-21 10:00", 1.0, customer_id="c")]
    + [sale("10:00", 2.0, customer_id="c"), sale("10:00:01", 4.0, customer_id="c")]
    + [
        sale("10:00", 8.0),
        sale(None, 16.0, customer_id="c"),
        sale("10:00", 0.0, customer_id="c"),
    ],
    expected=[("alpha", "ad", "phone", 2, 3.0), ("alpha", None, None, 3, 28.0)],
)
example(
    "stream_view_outcomes",
    views=[
        make_event(time, customer_id="c")
        for time in ("08:59:59", "09:00", "09:00", "10:00", "10:01")
    ]
    + [make_event("09:30")],
    sales=[
        sale("10:00", customer_id="c"),
        sale("10:30", 0.0, customer_id="c"),
        sale("10:45", customer_id="c"),
    ],
    columns=["viewed_at", "bought_at"],
    expected=[
        (at("08:59:59"), None),
        (at("09:00"), at("10:00")),
        (at("10:00"), at("10:00")),
        (at("10:01"), at("10:45")),
    ],
)
example(
    "customer_profiles",
    views=[
        make_event("09:00", session_id="own", category="toys"),
        make_event("10:00", session_id="own", customer_id="a", category="home"),
        *(
            make_event(None, session_id="shared", customer_id=customer)
            for customer in ("a", "b", None)
        ),
    ],
    sales=[
        sale("11:00", -1.005, customer_id="a"),
        sale("12:00", None, customer_id="c"),
    ],
    expected=[
        ("a", at("09:00"), at("11:00"), 3, 1, "home", 1, -1.01),
        ("b", None, None, 1, 0, None, 0, 0.0),
        ("c", at("12:00"), at("12:00"), 0, 0, None, 0, 0.0),
    ],
)


@pytest.fixture(scope="module")
def result_of(request, spark, tmp_path_factory):
    """Yield a result lookup by example name. Selected examples run concurrently, since each leaves most cores idle."""
    root = tmp_path_factory.mktemp("examples")
    queries = discover_queries()

    def run_example(name):
        tables, options, columns, _ = EXAMPLES[name]
        return (
            queries[name](spark, write_dataset(root / name, **tables), **options)
            .select(columns or "*")
            .toArrow()
        )

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    futures = {name: pool.submit(run_example, name) for name in names}
    yield lambda name: futures[name].result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(result_of, name):
    assert_same_rows(result_of(name), EXAMPLES[name][-1])
