"""Tests that approximate aggregations match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.comparison import collect_sorted_rows, run_sql
from tillflow.operators import sketches
from tillflow.plans.customers.queries import (
    approx_audience_overlap,
    approx_unique_customers,
    stream_live_audience,
)
from tillflow.plans.events.queries import parse_events
from tillflow.plans.products.queries import approx_most_viewed_products
from tillflow.plans.registry import load_reference_sql
from tillflow.plans.revenue.queries import approx_ticket_quantiles


@pytest.fixture(params=["large_sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_last_column_approx_equal(approx_result, exact_result):
    expected = [
        (*row[:-1], pytest.approx(row[-1], rel=0.05, abs=2))
        for row in collect_sorted_rows(exact_result)
    ]
    assert expected and collect_sorted_rows(approx_result) == expected


def test_unique_customers(spark, folder):
    exact_sql = """
        SELECT grain, date_trunc(grain, event_time)::DATE, platform, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM view_events)
        WHERE platform IS NOT NULL AND customer_id IS NOT NULL AND event_time IS NOT NULL
        GROUP BY ALL
    """
    assert_last_column_approx_equal(
        approx_unique_customers(spark, folder), run_sql(folder, exact_sql)
    )


def test_live_audience(spark, folder):
    exact_sql = f"""
        WITH covering AS (
            SELECT *, date_trunc('minute', event_time) - to_minutes(unnest(range(5))) AS window_start,
                   max(event_time) OVER () AS newest
            FROM ({load_reference_sql(parse_events)})
            WHERE event_type = 'product_view' AND event_time IS NOT NULL AND session_id IS NOT NULL
        )
        SELECT platform, window_start, window_start + INTERVAL 5 MINUTE, count(*), count(DISTINCT session_id)
        FROM covering
        WHERE window_start + INTERVAL 7 MINUTE <= newest
        GROUP BY ALL
    """
    assert_last_column_approx_equal(
        stream_live_audience(spark, folder), run_sql(folder, exact_sql)
    )


def test_audience_overlap(spark, folder):
    customers_sql = """
        SELECT platform, list(DISTINCT customer_id)
        FROM (FROM view_events UNION ALL BY NAME FROM sale_events)
        WHERE platform IS NOT NULL AND customer_id IS NOT NULL
        GROUP BY ALL
    """
    expected = []
    for (platform_a, customers_a), (platform_b, customers_b) in combinations(
        collect_sorted_rows(run_sql(folder, customers_sql)), 2
    ):
        exact_sizes = len({*customers_a, *customers_b}), len(
            set(customers_a) & set(customers_b)
        )
        expected.append(
            (
                platform_a,
                platform_b,
                *(
                    pytest.approx(size, abs=max(0.03 * exact_sizes[0], 2))
                    for size in exact_sizes
                ),
            )
        )
    overlaps = collect_sorted_rows(approx_audience_overlap(spark, folder))
    assert overlaps == expected
    assert all(
        0 <= intersection_size <= union_size
        for *_, union_size, intersection_size in overlaps
    )


def test_ticket_quantiles(spark, folder):
    totals_sql = """
        SELECT region, date_trunc('week', event_time)::DATE, count(*), list(total ORDER BY total)
        FROM sale_events
        WHERE event_time IS NOT NULL AND total > 0 AND isfinite(total)
        GROUP BY ALL
    """
    actual_rows = collect_sorted_rows(approx_ticket_quantiles(spark, folder))
    for row, (*group, totals) in zip(
        actual_rows, collect_sorted_rows(run_sql(folder, totals_sql)), strict=True
    ):
        assert list(row[:3]) == group
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            ranks = range(
                bisect_left(totals, estimate) + 1, bisect_right(totals, estimate) + 1
            )
            assert any(
                abs(rank - quantile * len(totals)) <= 0.005 * len(totals) + 1
                for rank in ranks
            )


def assert_heavy_hitters(approx_result, exact_counts):
    estimates = {
        (week, product): (views, total)
        for week, product, views, total in collect_sorted_rows(approx_result)
    }
    assert estimates
    for week, product, views, total in exact_counts:
        if (week, product) in estimates:
            assert views >= 0.004 * total
            assert estimates.pop((week, product)) == (
                pytest.approx(views, abs=0.001 * total),
                total,
            )
        else:
            assert views < 0.005 * total
    assert not estimates


def test_most_viewed_products(spark, folder):
    exact_sql = """
        SELECT *, (sum(views) OVER (PARTITION BY week_start))::BIGINT
        FROM (
            SELECT date_trunc('week', event_time)::DATE AS week_start, product_name, count(*) AS views
            FROM view_events
            WHERE product_name IS NOT NULL AND event_time IS NOT NULL
            GROUP BY ALL
        )
    """
    assert_heavy_hitters(
        approx_most_viewed_products(spark, folder),
        collect_sorted_rows(run_sql(folder, exact_sql)),
    )


@pytest.fixture(scope="module")
def crowd(spark):
    """Return 400,000 views in one hour, with customer and product cardinalities far above any sketch's capacity."""
    row_id = F.col("id")
    return spark.range(400_000).select(
        F.timestamp_seconds(row_id % 3600).alias("event_time"),
        F.when(row_id < 200_000, "a").otherwise("b").alias("platform"),
        (row_id % 300_000).cast("string").alias("customer_id"),
        F.when(row_id % 2 == 0, -F.floor(F.sqrt(row_id) / 5))
        .otherwise(row_id)
        .cast("string")
        .alias("product_name"),
    )


def test_distinct_counts_when_cardinality_exceeds_sketch_capacity(crowd):
    daily_sketches_df = sketches.daily_audience_sketches(crowd)
    assert all(
        len(sketch) < 17_000
        for (sketch,) in collect_sorted_rows(daily_sketches_df, "customers")
    )
    assert (
        collect_sorted_rows(
            sketches.audience_by_period(daily_sketches_df), "unique_customers"
        )
        == [(pytest.approx(200_000, rel=0.05),)] * 6
    )
    expected_sizes = (
        pytest.approx(300_000, abs=9_000),
        pytest.approx(100_000, abs=9_000),
    )
    assert collect_sorted_rows(sketches.audience_overlap(crowd, crowd)) == [
        ("a", "b", *expected_sizes)
    ]


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(crowd):
    approx_result = sketches.most_viewed_products(crowd).toArrow()
    week = approx_result["week_start"][0].as_py()
    exact_counts = collect_sorted_rows(
        crowd.groupBy("product_name").count().where("count > 1")
    )
    assert_heavy_hitters(
        approx_result,
        [(week, product, views, 400_000) for product, views in exact_counts],
    )
