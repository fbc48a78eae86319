"""Validate graph, similarity and market basket algorithms against brute-force implementations."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import SALE_COLUMNS, VIEW_COLUMNS, at, create_df
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)
from tillflow import Dataset
from tillflow.operators import graphs
from tillflow.operators.attribution import removal_effects
from tillflow.operators.baskets import find_frequent_itemsets, extend_itemsets
from tillflow.operators.graphs import connected_components, page_rank
from tillflow.operators.matrices import sum_of_powers
from tillflow.operators.similarity import similar_products
from tillflow.plans.customers.queries import referrer_removal_effect
from tillflow.plans.products.queries import (
    frequent_product_sets,
    product_navigation_rank,
)
from tillflow.sources.workspace import materialize


def test_connected_components_handles_chain_star_and_isolated_pair(spark):
    expected_components = [
        [f"chain{n:03}" for n in range(200)],
        ["", *(f"spoke{n}" for n in range(50))],
        ["x", "y"],
    ]
    edges = [
        *pairwise(expected_components[0]),
        *(("", spoke) for spoke in expected_components[1]),
    ]
    edges += [("x", "y"), ("y", "x"), ("z", "z"), ("x", None)]
    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted_rows(
        connected_components(create_df(spark, {"a": "string", "b": "string"}, edges))
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        map(sorted, expected_components)
    )


def compute_stationary_distribution(nodes, weights, damping=0.85):
    matrix = np.array(
        [[weights.get((source, target), 0) for target in nodes] for source in nodes],
        dtype=float,
    )
    matrix[matrix.sum(axis=1) == 0] = 1
    matrix /= matrix.sum(axis=1, keepdims=True)
    probabilities = np.linalg.solve(
        np.eye(len(nodes)) - damping * matrix.T,
        np.full(len(nodes), (1 - damping) / len(nodes)),
    )
    return dict(zip(nodes, probabilities))


def test_page_rank_handles_split_hub_rank_sink_and_dangling_and_isolated_nodes(spark):
    weights = {("hub", f"leaf{n}"): n + 1 for n in range(9)}
    weights |= {
        ("leaf0", "hub"): 2,
        ("leaf1", "trap1"): 1,
        ("trap1", "trap2"): 1,
        ("trap2", "trap1"): 5,
    }
    nodes = sorted({"loner", *(node for edge in weights for node in edge)})
    edge_columns = {"source": "string", "target": "string", "weight": "bigint"}
    edges_df = create_df(
        spark, edge_columns, [(*edge, weight) for edge, weight in weights.items()]
    )
    scores_df = page_rank(
        create_df(spark, {"node": "string"}, zip(nodes)),
        edges_df,
        damping=0.5,
        links_per_row=2,
    )
    assert dict(collect_sorted_rows(scores_df, "node", "score")) == pytest.approx(
        compute_stationary_distribution(nodes, weights, 0.5), rel=1e-8
    )


def test_page_rank_iteration_shuffles_scores_but_not_edges(spark, monkeypatch, capsys):
    def explain_and_materialize(df):
        if "start" in df.columns:
            df.explain("formatted")
        return materialize(df)

    monkeypatch.setattr(graphs, "materialize", explain_and_materialize)
    cycle_df = spark.range(5).selectExpr(
        "id AS source", "(id + 1) % 5 AS target", "1 AS weight"
    )
    assert (
        collect_sorted_rows(
            page_rank(cycle_df.selectExpr("source AS node"), cycle_df), "score"
        )
        == [(pytest.approx(0.2),)] * 5
    )
    exchange_inputs = re.findall(r"Exchange\nInput .*", capsys.readouterr().out)
    assert exchange_inputs and not any(
        "moves#" in columns for columns in exchange_inputs
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_navigation_rank_matches_stationary_distribution(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    views_sql = "SELECT DISTINCT session_id, event_time, product_name FROM view_events"
    views = [
        view
        for view in collect_sorted_rows(run_sql(data_dir, views_sql))
        if None not in view
    ]
    weights = Counter(
        (a[2], b[2]) for a, b in pairwise(views) if a[0] == b[0] and a[2] != b[2]
    )
    products = sorted({view[2] for view in views})

    ranks = product_navigation_rank(spark, data_dir).toArrow()

    incoming_weights = [
        (product, sum(weights[source, product] for source in products))
        for product in products
    ]
    assert (
        collect_sorted_rows(ranks, "product_name", "incoming_weight")
        == incoming_weights
    )
    expected_scores = compute_stationary_distribution(products, weights)
    assert dict(collect_sorted_rows(ranks, "product_name", "score")) == pytest.approx(
        expected_scores, rel=1e-8
    )


def read_journeys(data_dir):
    """Return each customer journey as a list of referrers followed by a boolean conversion flag."""
    events_sql = """
        SELECT customer_id, event_time, false AS is_sale, referrer FROM view_events WHERE referrer IS NOT NULL
        UNION SELECT customer_id, event_time, true, '' FROM sale_events WHERE total > 0 AND isfinite(total)
    """
    journeys, open_journeys = [], defaultdict(list)
    for customer, _, is_sale, referrer in (
        event
        for event in collect_sorted_rows(run_sql(data_dir, events_sql))
        if None not in event
    ):
        if not is_sale:
            open_journeys[customer].append(referrer)
        elif customer in open_journeys:
            journeys.append([*open_journeys.pop(customer), True])
    return journeys + [[*referrers, False] for referrers in open_journeys.values()]


def compute_conversion_probability(journeys, removed_referrer=None):
    start = object()
    transitions = Counter(
        transition for journey in journeys for transition in pairwise([start, *journey])
    )
    probabilities = defaultdict(float, {True: 1.0})
    for _ in range(500):
        for state in {source for source, _ in transitions} - {removed_referrer}:
            outgoing = {
                target: count
                for (source, target), count in transitions.items()
                if source == state
            }
            probabilities[state] = sum(
                probabilities[target] * count for target, count in outgoing.items()
            ) / sum(outgoing.values())
    return probabilities[start]


def assert_removal_effects_match(effects_df, data_dir):
    journeys = read_journeys(data_dir)
    referrers = sorted({referrer for journey in journeys for referrer in journey[:-1]})
    assert collect_sorted_rows(effects_df) == [
        (
            referrer,
            sum(referrer in journey for journey in journeys),
            pytest.approx(
                1
                - compute_conversion_probability(journeys, referrer)
                / compute_conversion_probability(journeys),
                abs=1e-9,
            ),
        )
        for referrer in referrers
    ]


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_removal_effects_match_brute_force(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    assert_removal_effects_match(referrer_removal_effect(spark, data_dir), data_dir)


def test_removal_effects_handle_high_cardinality_referrers(spark):
    # Each customer has a unique link referrer followed by search, and one in three converts, so each link accounts for 1/600 of paths.
    views = [
        {"customer_id": str(i), "event_time": at(time), "referrer": referrer}
        for i in range(600)
        for time, referrer in (("10:00", f"link{i}"), ("10:01", "search"))
    ]
    sales = [
        {"customer_id": str(i), "event_time": at("10:02"), "total": 1.0}
        for i in range(0, 600, 3)
    ]
    effects_df = removal_effects(
        create_df(spark, VIEW_COLUMNS, views), create_df(spark, SALE_COLUMNS, sales)
    )
    assert_same_rows(
        effects_df,
        [("search", 600, 1.0), *((f"link{i}", 1, 1 / 600) for i in range(600))],
    )


def test_tiled_sum_of_powers_matches_closed_form(spark):
    transitions = (
        np.random.default_rng(0).random((11, 11)) * np.triu(np.ones((11, 11)), -2) / 12
    )
    entries = [
        (*map(int, index), transitions[tuple(index)])
        for index in np.argwhere(transitions)
    ]
    matrix_df = create_df(
        spark, {"row": "bigint", "column": "bigint", "value": "double"}, entries
    )
    result_df = sum_of_powers(matrix_df, 11, tile_size=4)
    expected = np.linalg.inv(np.eye(11) - transitions) - np.eye(11)
    assert [value for *_, value in collect_sorted_rows(result_df)] == pytest.approx(
        expected.ravel(), rel=1e-9
    )


def test_removal_effects_are_null_without_conversions(spark, awkward, empty):
    effects_df = removal_effects(
        Dataset(spark, awkward).views.read(), Dataset(spark, empty).sales.read()
    )
    assert set(collect_sorted_rows(effects_df, "removal_effect")) == {(None,)}


@pytest.mark.parametrize(("min_similarity", "min_shared"), [(0.3, 3), (0.5, 1)])
def test_similar_products_matches_brute_force_jaccard(
    spark, min_similarity, min_shared
):
    rng = random.Random(4)
    audiences = {}
    for cohort_size in (4, 6, 10, 20, 60):
        cohort = rng.sample(range(150), cohort_size)
        for product in range(14):
            members = rng.sample(cohort, rng.randint(1, cohort_size))
            audiences[f"p{cohort_size}-{product}"] = {"crawler", *map(str, members)}
    views = [
        {"product_name": name, "customer_id": member}
        for name in audiences
        for member in [*audiences[name], None]
    ]
    pairs = [
        (
            a,
            b,
            len(audiences[a] & audiences[b]),
            len(audiences[a] & audiences[b]) / len(audiences[a] | audiences[b]),
        )
        for a, b in combinations(sorted(audiences), 2)
    ]
    expected = [
        pair for pair in pairs if pair[2] >= min_shared and pair[3] >= min_similarity
    ]
    assert any(pair[3] == min_similarity for pair in expected)
    assert_same_rows(
        similar_products(
            create_df(spark, VIEW_COLUMNS, views * 2), min_similarity, min_shared
        ),
        expected,
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_frequent_itemsets_match_sql_with_small_block_size(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    itemsets_df = find_frequent_itemsets(
        Dataset(spark, data_dir).sales.read(), block_size=2
    )
    assert_matches_sql(itemsets_df, frequent_product_sets, data_dir)


def test_large_basket_pair_generation_is_distributed_across_tasks(spark):
    items_df = spark.range(56 * 400).selectExpr(
        "id div 400 AS basket", "array(id % 400) AS members"
    )
    pair_counts_df = (
        extend_itemsets(items_df).groupBy("basket", F.spark_partition_id()).count()
    )
    baskets = collect_sorted_rows(
        pair_counts_df.groupBy("basket").agg(F.sum("count"), F.max("count"))
    )
    assert len(baskets) == 56 and all(
        total == 400 * 399 / 2 and max_per_task < 0.6 * total
        for _, total, max_per_task in baskets
    )
