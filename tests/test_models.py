"""Test model accuracy on holdout data and check for temporal data leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import SALE_COLUMNS, VIEW_COLUMNS, at, create_df
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tillflow import Dataset
from tillflow.functions.times import utc_midnight
from tillflow.models.anomalies import customer_norms, product_norms, score_sales
from tillflow.models.demand import forecast_demand
from tillflow.models.propensity import score_visits
from tillflow.models.recommendations import cluster_products, recommend
from tillflow.models.segments import segment_customers
from tillflow.plans.alerts.queries import sale_anomaly_scores
from tillflow.plans.customers.queries import (
    customer_segments,
    product_recommendations,
    purchase_propensity,
)
from tillflow.plans.periods import LAST_WEEK_START, TRAINING_CUTOFF
from tillflow.plans.products.queries import category_demand_forecast
from tillflow.schemas import CATALOG_COLUMNS

HOLDOUT_VISITS_SQL = """
    SELECT *, EXISTS (
        FROM sale_events AS sale
        WHERE sale.customer_id = visit.customer_id AND total > 0 AND isfinite(total)
          AND event_time BETWEEN started_at AND started_at + INTERVAL 1 HOUR
    )
    FROM (SELECT customer_id, session_id, min(event_time) AS started_at FROM view_events GROUP BY ALL) AS visit
    WHERE customer_id IS NOT NULL AND session_id IS NOT NULL AND started_at >= TIMESTAMPTZ '2025-04-14'
"""


def test_propensity_meets_auc_threshold_and_is_calibrated(spark, sample):
    scores = purchase_propensity(spark, sample).toArrow()
    assert_same_rows(
        scores.drop_columns("probability"), run_sql(sample, HOLDOUT_VISITS_SQL)
    )
    labels = scores["bought"].to_numpy()
    probabilities = scores["probability"].to_numpy()
    auc = (
        np.sign(probabilities[labels][:, None] - probabilities[~labels]).mean() / 2
        + 0.5
    )
    assert auc >= 0.62
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.07)


def test_propensity_ignores_events_after_visit_start(spark, awkward):
    dataset = Dataset(spark, awkward)
    is_historical = F.col("event_time") <= LAST_WEEK_START
    full_scores_df = purchase_propensity(spark, awkward)
    historical_scores_df = score_visits(
        dataset.views.read().where(is_historical),
        dataset.sales.read().where(is_historical),
        TRAINING_CUTOFF,
    )
    assert_same_rows(
        full_scores_df.drop("probability"), run_sql(awkward, HOLDOUT_VISITS_SQL)
    )
    expected = [
        (*visit, pytest.approx(probability))
        for *visit, probability in collect_sorted_rows(
            historical_scores_df.drop("bought")
        )
    ]
    assert (
        expected
        and collect_sorted_rows(
            full_scores_df.where(F.col("started_at") <= LAST_WEEK_START).drop("bought")
        )
        == expected
    )


def test_propensity_learns_separate_weight_for_rare_referrer(spark):
    referrers = ["rare"] * 8 + ["search"] * 1992
    times = [at("2025-04-01 10:00")] * len(referrers) + [at("10:00")] * 2
    views = [
        {
            "customer_id": f"c{i}",
            "session_id": "s",
            "event_time": time,
            "referrer": referrer,
        }
        for i, (time, referrer) in enumerate(zip(times, [*referrers, "rare", "unseen"]))
    ]
    sales = [{**view, "total": 1.0} for view in views[:200]]
    scores_df = score_visits(
        create_df(spark, VIEW_COLUMNS, views),
        create_df(spark, SALE_COLUMNS, sales),
        TRAINING_CUTOFF,
    )
    (_, rare_probability), (_, unseen_probability) = collect_sorted_rows(
        scores_df, "customer_id", "probability"
    )
    assert 1.3 * unseen_probability < rare_probability < 0.9


def get_validated_recommendations(spark, data_dir):
    """Return each customer's recommendations and their purchases before and after the training cutoff.

    Asserts that each recommendation list is complete, is sorted by score and excludes prior purchases.
    """
    events_sql = """
        SELECT DISTINCT customer_id, product_name, event_time < TIMESTAMPTZ '2025-04-14', total IS NOT NULL
        FROM (FROM view_events UNION ALL BY NAME FROM sale_events WHERE total > 0 AND isfinite(total))
        WHERE customer_id IS NOT NULL AND product_name IS NOT NULL AND event_time IS NOT NULL
    """
    products = set()
    train_purchases = {}
    holdout_purchases = defaultdict(set)
    rankings = defaultdict(list)
    for customer, product, is_train, is_sale in collect_sorted_rows(
        run_sql(data_dir, events_sql)
    ):
        if is_train:
            products.add(product)
            train_purchases.setdefault(customer, set()).update(
                [product] if is_sale else []
            )
        elif is_sale:
            holdout_purchases[customer].add(product)
    for customer, *entry in collect_sorted_rows(
        product_recommendations(spark, data_dir)
    ):
        rankings[customer].append(entry)

    assert set(rankings) <= set(train_purchases)
    recommendations = {
        customer: {product for _, product, _ in rankings[customer]}
        for customer in train_purchases
    }
    for customer, purchased in train_purchases.items():
        scores = [score for *_, score in rankings[customer]]
        assert [rank for rank, *_ in rankings[customer]] == list(
            range(1, min(10, len(products - purchased)) + 1)
        )
        assert (
            len(recommendations[customer]) == len(scores)
            and recommendations[customer] <= products - purchased
        )
        assert scores == sorted(scores, reverse=True)
    return recommendations, train_purchases, holdout_purchases


def test_recommendations_outperform_best_seller_baseline(spark, large_sample):
    recommendations, train_purchases, holdout_purchases = get_validated_recommendations(
        spark, large_sample
    )
    buyer_counts = Counter(
        product for purchased in train_purchases.values() for product in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = baseline_hits = 0
    for customer, purchased in train_purchases.items():
        baseline = [
            product
            for product in best_sellers[: 10 + len(purchased)]
            if product not in purchased
        ][:10]
        hits += bool(holdout_purchases[customer] & recommendations[customer])
        baseline_hits += bool(holdout_purchases[customer].intersection(baseline))
    assert hits > 1.2 * baseline_hits


def test_recommendations_fill_top_k_unless_candidates_are_exhausted(spark, awkward):
    recommendations, _, _ = get_validated_recommendations(spark, awkward)
    assert any(recommendations.values())


def test_recommendations_match_brute_force_and_use_low_weight_edges(spark):
    paths = [["hub", f"spoke{i:02}"] for i in range(80)] + [
        [f"hit{i % 12}"] for i in range(24)
    ]
    paths += [["hub"] * 30, ["spoke79", "hub", "spoke78"], ["hit1", "hit2", "hit1"]]
    views = [
        {
            "customer_id": f"c{i}",
            "product_name": product,
            "event_time": at("10:00") + timedelta(seconds=step),
        }
        for i, path in enumerate(paths)
        for step, product in enumerate(path)
    ]
    views = create_df(spark, VIEW_COLUMNS, views)
    sales = create_df(spark, SALE_COLUMNS, [])
    popularity = Counter(product for path in paths for product in set(path))
    cluster_by_product = {product: product for product in popularity} | dict(
        collect_sorted_rows(cluster_products(views))
    )

    def compute_score(product, path):
        cluster_members = [
            other
            for other in popularity
            if cluster_by_product[other] == cluster_by_product[product]
        ]
        cluster_affinity = (
            sum(map(path.count, cluster_members))
            * popularity[product]
            / sum(map(popularity.get, cluster_members))
        )
        return round(
            popularity[product] / popularity.total()
            + (0.5 * path.count(product) + 1.5 * cluster_affinity) / (len(path) + 3),
            12,
        )

    expected = [
        (f"c{i}", rank, product, compute_score(product, path))
        for i, path in enumerate(paths)
        for rank, product in enumerate(
            sorted(
                popularity, key=lambda product: (-compute_score(product, path), product)
            )[:10],
            1,
        )
    ]
    assert_same_rows(recommend(views, sales, customers_per_copy=20), expected)
    # Popularity alone would put no single-visitor spoke in the top 10. The customer who only views the hub
    # gets the hub, two popular products and seven spokes.
    assert (
        sum(
            customer == "c104" and product.startswith("spoke")
            for customer, _, product, _ in expected
        )
        == 7
    )


@pytest.mark.parametrize("tables", ["sample", "large_sample"])
def test_segments_converge_with_low_within_cluster_variance(request, spark, tables):
    customers = customer_segments(spark, request.getfixturevalue(tables)).toArrow()
    features = np.log1p(
        [
            customers[name].to_numpy()
            for name in ("recency_days", "frequency", "monetary")
        ]
    ).T
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = customers["segment"].to_numpy()
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.35 * (features**2).sum()


@pytest.mark.parametrize("totals", [[5.0, 5.0, 5.0], [5.0, 5.0, 900.0]])
def test_identical_customers_share_segment_with_fewer_points_than_clusters(
    spark, totals
):
    sales = [
        {"customer_id": customer, "event_time": at("10:00"), "total": total}
        for customer, total in zip("abc", totals)
    ]
    assignments = set(
        collect_sorted_rows(
            segment_customers(create_df(spark, SALE_COLUMNS, sales)),
            "monetary",
            "segment",
        )
    )
    assert (
        len(assignments)
        == len({segment for _, segment in assignments})
        == len(set(totals))
    )


DAILY_UNITS_SQL = """
    WITH sold AS (
        SELECT category, event_time::DATE AS sold_on, quantity,
               unnest(generate_series(DATE '2025-04-21', DATE '2025-04-27', INTERVAL 1 DAY))::DATE AS forecast_date
        FROM sale_events JOIN product_catalog USING (product_name)
        WHERE quantity > 0 AND category IS NOT NULL
    )
    SELECT category, forecast_date, sum(if(sold_on = forecast_date, quantity, 0))::BIGINT,
           sum(if(sold_on = forecast_date - 7, quantity, 0))::BIGINT
    FROM sold
    GROUP BY ALL
    HAVING min(sold_on) < DATE '2025-04-21'
"""


@pytest.mark.parametrize("tables", ["sample", "large_sample"])
def test_forecast_outperforms_seasonal_naive_baseline(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    result = category_demand_forecast(spark, data_dir).toArrow()
    assert_same_rows(
        result.drop_columns("forecast_units"), run_sql(data_dir, DAILY_UNITS_SQL)
    )
    forecast, actual, last_week = (
        result[f"{name}_units"].to_numpy()
        for name in ("forecast", "actual", "last_week")
    )
    assert np.abs(forecast - actual).sum() < np.abs(last_week - actual).sum()


@pytest.mark.parametrize(
    "start", [date(2025, 4, 21), date(2025, 3, 5), date(2025, 1, 1)]
)
def test_forecast_ignores_future_data_and_handles_short_history(spark, awkward, start):
    dataset = Dataset(spark, awkward)
    sales_df = dataset.sales.read()
    catalog_df = dataset.catalog.read()
    columns = ("category", "forecast_date", "forecast_units")
    forecast = forecast_demand(sales_df, catalog_df, start).select(*columns).toArrow()
    history_only_forecast_df = forecast_demand(
        sales_df.where(F.col("event_time") < utc_midnight(start)), catalog_df, start
    )
    assert_same_rows(forecast, history_only_forecast_df.select(*columns))
    assert forecast.num_rows and all(
        0 <= units < np.inf
        for (units,) in collect_sorted_rows(forecast, "forecast_units")
    )


def test_forecast_applies_exponential_decay_over_full_history(spark):
    history = [("desk", age, 100) for age in range(1, 100)] + [
        ("sled", 60, 10),
        ("desk", 20_000, 1),
    ]
    sales = [
        {
            "product_name": name,
            "event_time": at("10:00") - timedelta(age),
            "quantity": n,
        }
        for name, age, n in history
    ]
    catalog_df = create_df(
        spark, CATALOG_COLUMNS, [("desk", "home"), ("sled", "winter")]
    )
    forecast_df = forecast_demand(
        create_df(spark, SALE_COLUMNS, sales), catalog_df, date(2025, 4, 28)
    )
    expected_winter_units = (
        10 * 0.5 ** (60 / 28) / sum(0.5 ** (age / 28) for age in range(1, 100))
    )
    assert [
        units
        for _, units in collect_sorted_rows(forecast_df, "category", "forecast_units")
    ] == pytest.approx([100] * 7 + [expected_winter_units] * 7, rel=0.01)


def test_each_anomaly_type_is_flagged_with_its_reason(spark):
    def make_sale(
        event_id, unit_price, quantity=1, total=None, product="desk", customer="regular"
    ):
        amounts = {
            "unit_price": unit_price,
            "quantity": quantity,
            "total": total or unit_price * quantity,
        }
        return {
            "event_id": event_id,
            "product_name": product,
            "customer_id": customer,
            **amounts,
        }

    history = [make_sale("past", 95.0 + i % 10) for i in range(60)] + [
        make_sale("typing error", 10_000.0)
    ]
    live_sales = [
        make_sale("usual", 101.0),
        make_sale("refund", 101.0, quantity=-1),
        make_sale("unknown", 7000.0, product="new", customer=None),
        make_sale("price", 10.0),
        make_sale("quantity", 100.0, quantity=40, customer="newcomer"),
        make_sale("spend", 9000.0, product="new"),
        make_sale("arithmetic", 100.0, total=10.0),
    ]
    history_df = create_df(spark, SALE_COLUMNS, history)
    scores_df = score_sales(
        create_df(spark, SALE_COLUMNS, live_sales),
        product_norms(history_df),
        customer_norms(history_df),
    )
    assert scores_df.count() == len(live_sales)
    flagged = collect_sorted_rows(scores_df.where("needs_review"), "event_id", "reason")
    assert flagged == [
        (reason, reason) for reason in ("arithmetic", "price", "quantity", "spend")
    ]


def test_anomaly_scores_flag_unseen_sales_far_outside_catalog_price_range(
    spark, large_sample
):
    scores_df = sale_anomaly_scores(spark, large_sample).join(
        Dataset(spark, large_sample).catalog.read(), "product_name"
    )
    is_mispriced = ~F.col("unit_price").between(
        F.col("price_min") / 2, F.col("price_max") * 2
    )
    review_rates = dict(
        scores_df.groupBy(is_mispriced)
        .agg(F.avg(F.col("needs_review").cast("int")))
        .collect()
    )
    assert review_rates[True] > 0.9
    assert review_rates[False] < 0.03
