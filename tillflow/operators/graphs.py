"""Iterative graph algorithms built on joins and aggregations. Each iteration is materialized to truncate lineage."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.rows import union_by_name
from tillflow.session import get_shuffle_partitions
from tillflow.sources.workspace import cached, materialize

_EDGES_PER_TASK = 500_000
_STEPS_PER_ITERATION = 6
_EXTRAPOLATION_ITERATION = 3
_EDGES_PER_ROW = 50_000


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return the connected `component` of each `node`, given undirected edges between columns `a` and `b`.

    Each iteration rehashes the labels, and every node takes the lowest-hashed label among its own and its neighbours'.
    The graph contracts by a constant fraction on average, so even a long chain needs only O(log n) iterations
    (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020). On alternate iterations, leaf nodes
    always take their neighbour's label, which contracts the star around a shared session in one step.
    """
    edges = materialize(_distinct_edges(raw_edges))
    parallelism = raw_edges.sparkSession.sparkContext.defaultParallelism
    label_mappings = []
    while edge_count := edges.count():
        # Reduce the partition count as the graph shrinks, since write tasks are expensive even when empty.
        num_partitions = max(parallelism, edge_count // _EDGES_PER_TASK)
        mapping = materialize(
            _assign_component_labels(edges, len(label_mappings)).coalesce(
                num_partitions
            )
        )
        label_mappings.append(mapping)
        for endpoint in ("a", "b"):
            edges = (
                edges.join(mapping.toDF(endpoint, "merged"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("merged", endpoint)
            )
        edges = materialize(_distinct_edges(edges).coalesce(num_partitions))

    components = (
        label_mappings.pop() if label_mappings else edges.toDF("node", "component")
    )
    for mapping in reversed(label_mappings):
        resolved = mapping.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = resolved.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    links_per_row: int = _EDGES_PER_ROW,
) -> DataFrame:
    """Compute the weighted PageRank `score` of each `node`, given edges with `source`, `target` and `weight`.

    The random walk follows an edge with probability `damping`. Otherwise, or from a dangling node, it teleports to a
    random node. Iterations of several steps repeat until no score's relative change exceeds `tolerance`. Edges are
    partitioned by source once and cached, so each step shuffles only the scores.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, got {damping}")
    nodes, transitions = _build_indexed_graph(nodes, edges, damping, links_per_row)
    node_count, dangling_mass, max_parts = nodes.agg(
        F.count("*"), F.count_if(F.col("parts") == 0), F.max("parts")
    ).first()
    if not node_count:
        return nodes.select("node", F.lit(0.0).alias("score"))
    join_keys = ["id", "part"] if max_parts > 1 else ["id"]
    by_source = transitions.repartition(
        get_shuffle_partitions(edges.sparkSession), *join_keys
    ).groupBy(*join_keys)
    scores = nodes.select("id", "parts", F.lit(1.0).alias("score"))
    total_mass = node_count

    with cached(
        by_source.agg(F.collect_list("move").alias("moves")).sortWithinPartitions(
            *join_keys
        )
    ) as adjacency_lists:
        # Spark only uses a cache's partitioning once the cache is populated.
        adjacency_lists.count()
        for iteration in count(1):
            # Scale scores so that teleportation, including from dangling nodes, contributes exactly 1 to each node.
            start_score = F.col("score") / (
                ((1 - damping) * total_mass + damping * dangling_mass) / node_count
            )
            scores = scores.select(
                "id", "parts", start_score.alias("start"), start_score.alias("score")
            )
            for _ in range(_STEPS_PER_ITERATION):
                scores = _propagate_scores(scores, adjacency_lists, join_keys)
            scores = materialize(scores).withColumn(
                "change", F.expr("abs(1 - start / score)")
            )
            if iteration == _EXTRAPOLATION_ITERATION:
                # The slowest error term, from closed cycles, decays by exactly `damping` per step, so subtract it
                # (Haveliwala et al., "Computing PageRank using power extrapolation", 2003).
                scores = scores.withColumn(
                    "score",
                    F.col("score") - damping**_STEPS_PER_ITERATION * F.col("start"),
                )
            convergence_exprs = (
                "max(change)",
                "sum(score)",
                "sum(if(parts = 0, score, 0))",
            )
            max_change, total_mass, dangling_mass = scores.selectExpr(
                *convergence_exprs
            ).first()
            if max_change <= tolerance:
                return scores.join(nodes, "id").select(
                    "node", (F.col("score") / total_mass).alias("score")
                )


def _distinct_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.where(F.col("a") != F.col("b"))
    return without_self_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _assign_component_labels(edges: DataFrame, iteration: int) -> DataFrame:
    def hash_sort_key(name: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(iteration), name).alias("lot"), F.col(name).alias("name")
        )

    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    nodes = symmetric_edges.groupBy("node").agg(
        F.min(hash_sort_key("neighbour")).alias("best"),
        F.count("*").alias("neighbours"),
    )
    use_neighbour_label = (F.col("neighbours") == 1) & F.lit(iteration % 2 == 0)
    label = F.when(use_neighbour_label, F.col("best")).otherwise(
        F.least("best", hash_sort_key("node"))
    )
    return nodes.select("node", label["name"].alias("component"))


def _build_indexed_graph(
    nodes: DataFrame, edges: DataFrame, damping: float, links_per_row: int
) -> tuple[DataFrame, DataFrame]:
    """Return nodes with numeric IDs and a transition (`move`) per edge. High-degree nodes are salted into `parts`."""
    by_source = union_by_name(
        nodes, edges.select(F.col("source").alias("node"), "weight")
    ).groupBy("node")
    degrees = by_source.agg(
        F.sum("weight").alias("outgoing"),
        F.ceil(F.count("weight") / links_per_row).alias("parts"),
    )
    # Materialize before assigning IDs so that row order is stable across task retries.
    nodes = materialize(
        materialize(degrees).withColumn("id", F.monotonically_increasing_id())
    )
    transitions = (
        edges.join(nodes.withColumnRenamed("node", "source"), "source")
        .join(nodes.selectExpr("node AS target", "id AS to"), "target")
        .select(
            "id",
            F.pmod(F.xxhash64("to"), F.col("parts")).alias("part"),
            F.struct(
                "to", (F.col("weight") / F.col("outgoing") * damping).alias("chance")
            ).alias("move"),
        )
    )
    # A zero-probability self-loop carries each node and its state into the next step.
    self_loops = nodes.selectExpr(
        "id", "0 AS part", "struct(id AS to, 0D AS chance) AS move"
    )
    return nodes, materialize(transitions.unionByName(self_loops))


def _propagate_scores(
    scores: DataFrame, adjacency_lists: DataFrame, join_keys: list[str]
) -> DataFrame:
    if "part" in join_keys:
        scores = scores.selectExpr(
            "*", "explode(sequence(0, greatest(parts - 1, 0))) AS part"
        )
    out_edges = scores.join(adjacency_lists.hint("merge"), join_keys).selectExpr(
        "id", "parts", "start", "score", "inline(moves)"
    )
    state_columns = (
        F.expr(f"max(if(to = id, {name}, NULL)) AS {name}")
        for name in ("parts", "start")
    )
    return (
        out_edges.groupBy("to")
        .agg(*state_columns, F.expr("1 + sum(score * chance) AS score"))
        .withColumnRenamed("to", "id")
    )
