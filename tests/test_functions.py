"""Tests for money and time functions, using Python's decimal and datetime arithmetic as the reference."""

import math
import random
from datetime import UTC, date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from zoneinfo import ZoneInfo

import pytest

from tests.builders import at, create_df
from tests.comparison import collect_sorted_rows
from tillflow.functions.money import finite, line_total, sum_money, to_cents
from tillflow.functions.times import (
    MINUTE,
    local_date,
    parse_time,
    period_start,
    utc_date,
    utc_hour,
    utc_week,
)


def decimal_cents(amount, quantity=1):
    return int(
        (Decimal(repr(amount)) * quantity * 100).to_integral_value(ROUND_HALF_UP)
    )


def generate_rounding_edge_cases():
    rng = random.Random(3)
    cents = [
        rng.randrange(-(10**digits), 10**digits)
        for digits in range(13)
        for _ in range(30)
    ]
    midpoints = [(whole_cents * 10 + 5) / 1000 for whole_cents in cents]
    adjacent_floats = [
        math.nextafter(midpoint, direction)
        for midpoint in midpoints
        for direction in (-math.inf, math.inf)
    ]
    return [
        *midpoints,
        *adjacent_floats,
        0.0,
        1.005,
        2.675,
        1079.6399999999999,
        *(rng.uniform(-99, 99) for _ in range(200)),
    ]


def test_to_cents_rounds_decimal_value_half_away_from_zero(spark):
    amounts_df = create_df(
        spark,
        {"amount": "double"},
        [(amount,) for amount in generate_rounding_edge_cases()],
    )
    for amount, cents in collect_sorted_rows(
        amounts_df.withColumn("cents", to_cents("amount"))
    ):
        assert cents == decimal_cents(amount), amount


def test_line_total_rounds_once_after_multiplying(spark):
    line_items = [
        (price, quantity)
        for price in generate_rounding_edge_cases()
        for quantity in (1, 3, -7)
    ]
    sales_df = create_df(spark, {"price": "double", "quantity": "int"}, line_items)
    for price, quantity, total in collect_sorted_rows(
        sales_df.withColumn("total", line_total("price", "quantity"))
    ):
        assert total == decimal_cents(price, quantity) / 100, (price, quantity)


def test_non_finite_amounts_become_null(spark):
    amounts_df = create_df(
        spark,
        {"amount": "double"},
        [(math.nan,), (math.inf,), (-math.inf,), (None,), (9.9e16,)],
    )
    result_df = amounts_df.select(
        finite("amount").alias("finite"), to_cents("amount").alias("cents")
    )
    assert collect_sorted_rows(result_df) == [(None, None)] * 4 + [
        (9.9e16, 99 * 10**17)
    ]


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        ([9e15] * 11, 9.9e16),
        ([9e25, 0.01, -9e25], 0.01),
        ([1e300, 1.0], 1e300),
        ([1e26, 0.01, -1e26, math.nan], 0.01),
    ],
)
def test_sum_money_handles_large_amounts_without_overflow(spark, amounts, expected):
    assert collect_sorted_rows(
        create_df(spark, {"amount": "double"}, zip(amounts)).agg(sum_money("amount"))
    ) == [(expected,)]


def test_to_cents_raises_on_overflow(spark):
    with pytest.raises(Exception, match="too large to count in cents: 1.0E300"):
        create_df(spark, {"amount": "double"}, [(1e300,)]).select(
            to_cents("amount")
        ).collect()


def test_sums_do_not_depend_on_partitioning(spark):
    amounts_df = create_df(
        spark, {"amount": "double"}, [(0.1,), (1e9,), (-1e9,), (0.7,)] * 250
    )
    assert {
        amounts_df.repartition(num_partitions).agg(sum_money("amount")).first()[0]
        for num_partitions in (1, 7)
    } == {200.0}


def test_parse_time_accepts_only_iso_timestamps(spark):
    expected = {
        "2025-04-28T10:00:00": at("10:00"),
        "2025-04-28 10:00:59.999999": at("10:00:59.999999"),
        "2025-04-28T10:00:00.5Z": at("10:00:00.5"),
        "2025-04-27T23:30:00-03:00": at("02:30"),
        "2025-04-28T10:00:00+0530": at("04:30"),
        "2025-04-28T10:00:00+02": at("08:00"),
        "2025-04-28T10:00:00.123456789": at("10:00:00.123456"),
        "2025-09-28T03:00:00": at("2025-09-28 03:00"),
    }
    invalid_inputs = [
        "",
        "unknown",
        "now",
        "2025",
        "10:00:00",
        "29/04/2025 08:15:00",
        "1745900000000",
    ]
    invalid_inputs += ["2025-04-31T09:00:00", "2025-04-28T25:00:00"]
    input_df = create_df(
        spark, {"text": "string"}, [(text,) for text in [*expected, *invalid_inputs]]
    )
    assert dict(
        collect_sorted_rows(input_df.withColumn("time", parse_time("text")))
    ) == expected | dict.fromkeys(invalid_inputs)


def test_calendar_functions_ignore_session_time_zone(spark):
    boundaries = [
        at("2025-04-07 00:00"),
        at("2025-04-07 03:00"),
        at("1970-01-01 00:00"),
        at("2018-11-04 03:00"),
    ]
    timestamps_df = create_df(
        spark,
        {"time": "timestamp"},
        [
            (boundary - timedelta(microseconds=n),)
            for boundary in boundaries
            for n in (0, 1)
        ],
    )
    derived_columns = {
        "day": utc_date("time"),
        "hour": utc_hour("time"),
        "week": utc_week("time"),
        "minute": period_start("time", MINUTE),
        "local": local_date("time", "America/Sao_Paulo"),
    }
    for timestamp, *values in collect_sorted_rows(
        timestamps_df.withColumns(derived_columns)
    ):
        assert values == [
            timestamp.date(),
            timestamp.hour,
            date.fromordinal(timestamp.toordinal() - timestamp.weekday()),
            timestamp.replace(second=0, microsecond=0),
            timestamp.replace(tzinfo=UTC)
            .astimezone(ZoneInfo("America/Sao_Paulo"))
            .date(),
        ]
