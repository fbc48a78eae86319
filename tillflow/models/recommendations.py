"""Personalized product recommendations.

Products that customers tend to browse consecutively are clustered into neighbourhoods. A product's score for a
customer is a weighted sum of three terms: its global popularity, its share of the customer's interactions, and its
popularity within its neighbourhood multiplied by the customer's affinity for that neighbourhood.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.events import purchases
from tillflow.operators.graphs import connected_components
from tillflow.operators.rows import drop_missing, union_by_name
from tillflow.operators.sequences import Sequences, key_total, previous, running_sum
from tillflow.sources.workspace import materialize

_INTERACTION_KEYS = ("customer_id", "product_name")

_OWN_WEIGHT = 0.5
_NEIGHBOURHOOD_WEIGHT = 1.5
# Smoothing term added to denominators so that one or two events do not produce an overconfident share.
_PRIOR_EVENTS = 3
_CUSTOMERS_PER_REPLICA = 100_000


def recommend(
    views: DataFrame,
    sales: DataFrame,
    top_k: int = 10,
    customers_per_copy: int = _CUSTOMERS_PER_REPLICA,
) -> DataFrame:
    """Return the `top_k` highest-scoring products that each customer has not bought.

    The result is exact even though only a small candidate set is scored. Both within a neighbourhood and globally,
    products that a customer never interacted with rank by popularity alone, so they can qualify only from the `top_k`
    most popular unpurchased products in each ranking. `customers_per_copy` affects only how work is distributed.
    """
    event_cols = (*_INTERACTION_KEYS, "event_time")
    interactions = union_by_name(
        drop_missing(views, *event_cols).select(
            *event_cols, F.lit(False).alias("bought")
        ),
        purchases(sales, "product_name").select(
            *event_cols, F.lit(True).alias("bought")
        ),
    )
    by_customer_product = interactions.groupBy(*_INTERACTION_KEYS)
    interaction_counts = materialize(
        by_customer_product.agg(
            F.count("*").alias("touches"), F.max("bought").alias("bought")
        )
    )
    # Viewers have weight 1 and buyers have weight 3.
    votes = interaction_counts.groupBy("product_name").agg(
        (F.count("*") + 2 * F.count_if("bought")).alias("votes")
    )
    clustered = votes.join(cluster_products(interactions), "product_name", "left")
    products = materialize(
        clustered.withColumn(
            "neighbourhood", F.coalesce("neighbourhood", "product_name")
        )
    )

    customer_totals = materialize(
        interaction_counts.groupBy("customer_id").agg(
            (F.sum("touches") + _PRIOR_EVENTS).alias("attention")
        )
    )
    enriched = interaction_counts.join(customer_totals, "customer_id").join(
        products, "product_name"
    )
    preferences = materialize(
        enriched.withColumn("share", F.col("touches") / F.col("attention"))
    )
    history_candidates = preferences.select(
        *_INTERACTION_KEYS,
        "votes",
        "bought",
        (F.col("share") * _OWN_WEIGHT).alias("pull"),
    )
    candidates = union_by_name(
        history_candidates,
        _popularity_candidates(preferences, products, top_k, customers_per_copy),
    )

    popularity = F.max("votes") / (products.agg(F.sum("votes")).first()[0] or 1)
    # Round so that floating-point summation order does not affect how tied scores are ranked.
    score = (F.rint((popularity + F.sum("pull")) * 1e12) / 1e12).alias("score")
    scored = (
        candidates.groupBy(*_INTERACTION_KEYS)
        .agg(score, F.count_if("bought").alias("purchases"))
        .where("purchases = 0")
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_name"
    )
    ranked = scored.withColumn("place", F.row_number().over(rank_window))
    return ranked.where(F.col("place") <= top_k).select(
        "customer_id", "place", "product_name", "score"
    )


def cluster_products(interactions: DataFrame) -> DataFrame:
    """Assign a `neighbourhood` to each product that appears in a product-to-product transition.

    The edge weight between two products is their transition count normalized by both products' total transitions.
    Initial clusters are the connected components of each product's strongest edge. Each product is then assigned to
    the cluster to which it has the highest total edge weight.
    """
    order_cols = ["event_time", "product_name"]
    paths = (
        Sequences.of(interactions, ["customer_id"], order_cols)
        .merge_ties()
        .scan(before=previous("product_name"))
    )
    transitions = paths.rows.where("before != product_name")
    symmetric_pairs = transitions.selectExpr(
        "stack(2, product_name, before, before, product_name) AS (a, b)"
    )
    pair_counts = materialize(symmetric_pairs.groupBy("a", "b").count())
    totals = materialize(
        pair_counts.groupBy("b").agg((F.sum("count") + _PRIOR_EVENTS).alias("steps"))
    )
    # Edges are only compared within the same product `a`, so there is no need to normalize by its total.
    weighted_edges = materialize(
        pair_counts.join(totals, "b").selectExpr(
            "a", "b", "bigint(1e9 * count / sqrt(steps)) AS tie"
        )
    )

    def select_strongest_edges(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.max(F.struct("tie", "b"))["b"].alias("b"))

    components = materialize(
        connected_components(select_strongest_edges(weighted_edges))
    )
    by_component = weighted_edges.join(components, F.col("b") == F.col("node")).groupBy(
        "a", F.col("component").alias("b")
    )
    return select_strongest_edges(by_component.agg(F.sum("tie").alias("tie"))).toDF(
        "product_name", "neighbourhood"
    )


def _popularity_candidates(
    preferences: DataFrame, products: DataFrame, top_k: int, customers_per_copy: int
) -> DataFrame:
    """Return top-ranked products and those in each customer's history, with their neighbourhood score (`pull`).

    Each product appears in two popularity rankings (`chart`): one for its neighbourhood and a global one. The global
    ranking supplies candidates but contributes zero to `pull`.
    """
    ranking_key = F.explode(F.array(F.array("neighbourhood"), F.array())).alias("chart")
    ranking_entries = products.select(
        ranking_key, "product_name", "votes", (-F.col("votes")).alias("deficit")
    )
    ordered = Sequences.of(ranking_entries, ["chart"], ["deficit", "product_name"])
    rankings = materialize(
        ordered.scan(rank=running_sum(F.lit(1)), chart_votes=key_total("votes")).rows
    )

    interactions = preferences.select(
        *_INTERACTION_KEYS, "share", "bought", ranking_key
    )
    rank_cutoff = (F.count_if("bought") + top_k).alias("depth")
    affinities = materialize(
        interactions.groupBy("customer_id", "chart").agg(
            F.sum("share").alias("affinity"), rank_cutoff
        )
    )
    # Salt the join to avoid hot keys: replicate a ranking's top products once per `customers_per_copy` customers.
    num_replicas = F.ceil(F.count("*") / customers_per_copy).alias("copies")
    ranking_stats = materialize(
        affinities.groupBy("chart").agg(num_replicas, F.max("depth").alias("deepest"))
    )
    replicas_at_rank = F.ceil(
        F.col("copies") * F.least(F.lit(1.0), top_k / F.col("rank"))
    )
    top_products = rankings.join(ranking_stats, "chart").where("rank <= deepest")
    salted_products = materialize(
        top_products.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), replicas_at_rank - 1))
        )
    )
    customer_ranks = affinities.join(ranking_stats, "chart").withColumn(
        "rank", F.explode(F.sequence(F.lit(1), "depth"))
    )
    customer_ranks = customer_ranks.withColumn(
        "copy", F.pmod(F.xxhash64("customer_id"), replicas_at_rank)
    )

    ranked_interactions = interactions.join(rankings, ["chart", "product_name"]).join(
        affinities, ["customer_id", "chart"]
    )
    neighbourhood_score = (
        F.size("chart")
        * _NEIGHBOURHOOD_WEIGHT
        * F.col("affinity")
        * F.col("votes")
        / F.col("chart_votes")
    )
    candidate_sets = customer_ranks.join(
        salted_products, ["chart", "rank", "copy"]
    ), ranked_interactions.where("rank > depth")
    return union_by_name(
        *(
            df.select(*_INTERACTION_KEYS, "votes", neighbourhood_score.alias("pull"))
            for df in candidate_sets
        )
    )
