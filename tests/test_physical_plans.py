"""Test the physical plan properties that determine query performance at scale."""

import contextlib
import io
import re

import pytest

from tillflow.plans.registry import discover_queries


@pytest.fixture
def plan_of(spark, sample):
    def explain_query(name):
        df = discover_queries()[name](spark, sample)
        with contextlib.redirect_stdout(io.StringIO()) as output:
            df.explain("formatted")
        return output.getvalue()

    return explain_query


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_windowed_revenue_parses_once_and_shuffles_only_partial_sums(plan_of):
    plan = plan_of("windowed_revenue")
    assert plan.count("from_json(") == 1
    assert extract_operators(plan).count("Exchange") == 1
    assert "partial_sum" in plan
    assert "ReadSchema: struct<payload:binary>" in plan


def test_all_alert_rules_share_one_scan_without_shuffle(plan_of):
    plan = plan_of("all_alerts")
    assert plan.count("from_json(") == extract_operators(plan).count("Scan") == 1
    assert "Exchange" not in extract_operators(plan)


def test_top_products_avoids_global_sort(plan_of):
    operators = extract_operators(plan_of("report_top_products"))
    assert "TakeOrderedAndProject" in operators and "Sort" not in operators


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    assert "ReadSchema: struct<product_name:string,total:double>" in plan_of(
        "revenue_by_product"
    )
    assert "GreaterThan(total,3000.0)" in plan_of("merge_alert_feeds")


def test_global_ranking_keeps_product_rows_hash_partitioned(plan_of):
    plan = plan_of("product_abc_classes")
    exchanges = re.findall(r"\) Exchange\nInput .*?: (.*)\nArguments: (\w+)", plan)
    assert {
        partitioning for columns, partitioning in exchanges if "product" in columns
    } == {"hashpartitioning"}


@pytest.mark.parametrize(
    "name", ["last_touch_attribution", "approx_audience_overlap", "stockout_lost_views"]
)
def test_lookup_and_pairwise_queries_avoid_single_partition_and_cross_join(
    plan_of, name
):
    plan = plan_of(name)
    assert "SinglePartition" not in plan
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        extract_operators(plan)
    )
