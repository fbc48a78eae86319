"""Clusters near-duplicate documents using BagMinHash signatures of their word shingles.

1. Documents with the same bag (multiset) of shingles are collapsed into one node.
2. Bags whose signatures match in a band share a locality-sensitive hashing (LSH) bucket.
3. Each bucket member is compared with the bucket's most central bag, the pivot, which connects a large group of
   near duplicates in linear time.
4. If a bucket still spans several components, an exact prefix filter finds every edge between them.

Every edge is verified on the full multisets, and buckets are never capped or expanded into all pairs.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillflow.llm.bagminhash import compute_signatures
from tillflow.llm.runtime import document_key, store, make_text_udf
from tillflow.llm.words import (
    GOLDEN_GAMMA,
    compute_offsets,
    hash_ngrams,
    hash_words,
    mix64,
)
from tillflow.operators.graphs import connected_components

_FREQUENCY_COUNTERS = 1 << 18
_BAGS_PER_BLOCK = 500
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings. The default LSH bands miss 7 in a million pairs at the threshold."""

    threshold: float = 0.8
    """Minimum weighted Jaccard similarity: the multiset intersection size divided by the union size."""
    shingle_words: int = 5
    bands: int = 30
    rows_per_band: int = 5

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.rows_per_band) < 1
        ):
            raise ValueError(
                f"the threshold must be in (0, 1] and the sizes at least 1, got {self}"
            )

    def is_reached(
        self, overlap: Column, weight: Column, other_weight: Column
    ) -> Column:
        """Return whether two bags with these weights and `overlap` shared shingles meet the similarity threshold."""
        return overlap + _ROUNDING_TOLERANCE >= self.threshold * (
            weight + other_weight - overlap
        )


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `class_id` (the smallest id in its transitive duplicate cluster) and `class_size`.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as one shingle, and
    all texts without words, including nulls, form one cluster. Shingles are compared by 64-bit fingerprints.

    Duplicate rows are counted and returned individually. Rows with the same id are clustered by their own text, and
    `class_id` is null only if every id in the cluster is null. Empty input produces empty output. Other columns are
    ignored.
    """
    doc_digests, clusters = _cluster_documents(docs, similarity)
    members = doc_digests.join(clusters.drop("key"), "digest")
    return members.select(
        "key.doc_id", F.col("first.doc_id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate `docs`, keeping one unchanged row with the smallest id per `cluster_near_duplicates` cluster."""
    _, clusters = _cluster_documents(docs, similarity)
    representative_keys = clusters.where(F.col("key") == F.col("first")).select("key")
    return _lookup_document_column(
        representative_keys, docs, F.struct("*").alias("row")
    ).select("row.*")


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the document-to-digest and digest-to-cluster mappings.

    The former has each row's `key` and bag `digest`. The latter has each digest's smallest `key`, along with its
    cluster's representative key (`first`) and `class_size`.
    """
    return_schema = "digest binary, weight bigint, buckets array<bigint>"
    signature_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: _compute_lsh_buckets(texts, similarity),
        return_schema,
    )
    signatures = store(
        docs.select(
            document_key().alias("key"), signature_udf("text").alias("signed")
        ).select("key", "signed.*")
    )
    first_value_aggs = (F.first(name).alias(name) for name in ("weight", "buckets"))
    distinct_bags = signatures.groupBy("digest").agg(
        _min_document_key().alias("key"),
        F.count("*").alias("copies"),
        *first_value_aggs,
    )
    bags = store(distinct_bags.withColumn("bag", F.monotonically_increasing_id()))

    members = _get_bucket_members(bags)
    bag_tokens = _get_candidate_tokens(docs, bags, members, similarity)
    length_filter = similarity.is_reached(
        F.least("pivot.weight", "weight"), F.col("pivot.weight"), F.col("weight")
    )
    pivot_pairs = members.where(length_filter).select(
        F.col("bag").alias("a"), F.col("pivot.bag").alias("b")
    )
    components = store(
        connected_components(_verify_pairs(pivot_pairs, bag_tokens, similarity))
    )

    unresolved = _find_unresolved_bags(
        store(_with_component(members.select("bucket", "bag"), components))
    )
    extra_edges = _verify_pairs(
        _find_prefix_candidates(store(bag_tokens.join(unresolved, "bag")), similarity),
        bag_tokens,
        similarity,
    )
    merges = connected_components(
        extra_edges.selectExpr("a_component AS a", "b_component AS b")
    )

    merged = _with_component(bags, components).join(
        merges.toDF("component", "merged"), "component", "left"
    )
    labelled = store(
        merged.select(
            "digest",
            "key",
            "copies",
            F.coalesce("merged", "component").alias("component"),
        )
    )
    clusters = store(
        labelled.groupBy("component").agg(
            _min_document_key().alias("first"), F.sum("copies").alias("class_size")
        )
    )
    return signatures.select("key", "digest"), store(
        labelled.join(clusters, "component").drop("component", "copies")
    )


def _get_bucket_members(bags: DataFrame) -> DataFrame:
    """Return the `bag` and `weight` of each non-pivot `bucket` member, along with the bucket's `pivot`.

    The pivot is the member with the most collisions across all its buckets. Among edited copies, this is the original
    or the copy closest to it, which matches many copies that are too dissimilar to match each other.
    """
    entries = bags.select("bag", "weight", F.explode("buckets").alias("bucket"))
    shared_buckets = store(
        entries.groupBy("bucket")
        .agg((F.count("*") - 1).alias("company"))
        .where("company > 0")
    )
    centrality = F.sum("company").over(Window.partitionBy("bag"))
    members = store(
        entries.join(shared_buckets, "bucket").withColumn("centrality", centrality)
    )
    pivots = store(
        members.groupBy("bucket").agg(
            F.max(F.struct("centrality", "bag", "weight")).alias("pivot")
        )
    )
    return store(
        members.join(pivots, "bucket")
        .where("bag != pivot.bag")
        .select("bucket", "bag", "weight", "pivot")
    )


def _get_candidate_tokens(
    docs: DataFrame, bags: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the `tokens` of each bag that shares a bucket with another bag."""
    candidate_bags = members.select(
        F.explode(F.array("bag", "pivot.bag")).alias("bag")
    ).distinct()
    candidate_keys = bags.join(candidate_bags, "bag", "left_semi").select("key", "bag")
    tokens_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: _build_multiset_tokens(texts, similarity),
        "array<bigint>",
    )
    return store(
        _lookup_document_column(candidate_keys, docs, F.col("text")).select(
            "bag", tokens_udf("text").alias("tokens")
        )
    )


def _verify_pairs(
    pairs: DataFrame, bag_tokens: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs of bags `a` and `b` whose exact multiset similarity meets the threshold."""
    pair_tokens = (
        pairs.distinct()
        .join(bag_tokens.toDF("a", "a_tokens"), "a")
        .join(bag_tokens.toDF("b", "b_tokens"), "b")
    )
    overlaps = F.array(F.size(F.array_intersect("a_tokens", "b_tokens")))
    is_match = F.exists(
        overlaps,
        lambda overlap: similarity.is_reached(
            overlap, F.size("a_tokens"), F.size("b_tokens")
        ),
    )
    return store(pair_tokens.where(is_match).select(*pairs.columns))


def _find_unresolved_bags(members: DataFrame) -> DataFrame:
    """Return the `bag` and `component` of members whose bucket spans multiple components."""
    mixed_buckets = (
        members.groupBy("bucket")
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .where("mixed")
    )
    return (
        members.join(store(mixed_buckets), "bucket", "left_semi")
        .select("bag", "component")
        .distinct()
    )


def _find_prefix_candidates(
    bag_tokens: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Use prefix filtering to find all candidate pairs of bags `a` and `b` in different components.

    With tokens sorted by ascending frequency, the overlap of two bags is bounded by the tokens remaining in each from
    their first shared token (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008).
    Documents that share only boilerplate are therefore never paired. Bags in a token's largest component are not
    joined with each other either, and long posting lists are split into blocks.
    """
    prefixes = store(_build_prefixes(bag_tokens, similarity))
    component_stats = prefixes.groupBy("token", "component").agg(
        F.count("*").alias("size"), F.min("weight").alias("lightest")
    )
    token_stats = component_stats.groupBy("token").agg(
        F.count("*").alias("components"),
        F.max_by("component", "size").alias("largest"),
        F.min("lightest").alias("lightest"),
        F.ceil(F.sum("size") / _BAGS_PER_BLOCK).alias("blocks"),
    )
    can_meet_threshold = similarity.is_reached(
        F.col("remaining"), F.col("weight"), F.col("lightest")
    )
    postings = store(
        prefixes.join(store(token_stats.where("components > 1")), "token").where(
            can_meet_threshold
        )
    )

    salted_postings = postings.withColumn(
        "block", F.pmod(F.xxhash64("bag"), F.col("blocks"))
    ).alias("a")
    probe_postings = postings.where("component != largest")
    probes = probe_postings.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    ).alias("b")
    is_canonical_pair = F.expr("a.component = a.largest OR a.component < b.component")
    positional_filter = similarity.is_reached(
        F.least("a.remaining", "b.remaining"), F.col("a.weight"), F.col("b.weight")
    )
    pairs = salted_postings.join(probes, ["token", "block"]).where(
        is_canonical_pair & positional_filter
    )
    return pairs.selectExpr(
        "a.bag AS a",
        "b.bag AS b",
        "a.component AS a_component",
        "b.component AS b_component",
    )


def _build_prefixes(bag_tokens: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each bag's prefix tokens, with the number of tokens `remaining` from each position.

    The prefix consists of the bag's rarest tokens, at least one of which must appear in any near duplicate. Any
    globally consistent token order is correct, so frequencies are approximated with a fixed number of hashed counters.
    """
    counter = F.pmod("token", F.lit(_FREQUENCY_COUNTERS)).alias("counter")
    counts = (
        bag_tokens.select(F.explode("tokens").alias("token"))
        .groupBy(counter)
        .count()
        .toArrow()
    )
    counters = np.zeros(_FREQUENCY_COUNTERS, np.int64)
    counters[counts["counter"].to_numpy()] = counts["count"].to_numpy()
    frequencies = bag_tokens.sparkSession.sparkContext.broadcast(counters)

    def select_rarest_tokens(tokens: np.ndarray) -> np.ndarray:
        order = np.lexsort([tokens, frequencies.value[tokens % _FREQUENCY_COUNTERS]])
        return tokens[
            order[
                : int(len(tokens) * (1 - similarity.threshold + _ROUNDING_TOLERANCE))
                + 1
            ]
        ]

    @F.arrow_udf("array<bigint>")
    def extract_prefix(bags: pa.Array) -> pa.Array:
        return pa.array(
            [select_rarest_tokens(bag.values.to_numpy()) for bag in bags],
            pa.list_(pa.int64()),
        )

    weighted_bags = bag_tokens.withColumn("weight", F.size("tokens"))
    prefixes = weighted_bags.select(
        "bag",
        "component",
        "weight",
        F.posexplode(extract_prefix("tokens")).alias("place", "token"),
    )
    return prefixes.withColumn("remaining", F.col("weight") - F.col("place")).drop(
        "place"
    )


def _with_component(bags: DataFrame, components: DataFrame) -> DataFrame:
    joined = bags.join(components.toDF("bag", "component"), "bag", "left")
    return joined.withColumn("component", F.coalesce("component", "bag"))


def _min_document_key() -> Column:
    return F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"]


def _lookup_document_column(
    keys: DataFrame, docs: DataFrame, value_col: Column
) -> DataFrame:
    """Join each `key` to `value_col` from one matching document. Duplicates are dropped before the shuffle."""
    # Materialized keys have nullable fields. The join reuses the window's shuffle of the texts only if key types match.
    keyed_docs = docs.select(
        document_key().cast(keys.schema["key"].dataType).alias("key"), value_col
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key.doc_id"))
    return (
        keyed_docs.withColumn("copy", row_number)
        .where("copy = 1")
        .drop("copy")
        .join(keys, "key")
    )


def _hash_shingles(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Return the sorted fingerprints of each text's shingles, including duplicates."""
    word_lists = (text.lower().split() for text in texts)
    padded = [
        words + [b""] * (width - len(words)) if 0 < len(words) < width else words
        for words in word_lists
    ]
    hashes = hash_ngrams(hash_words(padded), width)
    return [
        np.sort(hashes[start : max(stop - width + 1, start)])
        for start, stop in pairwise(compute_offsets(padded))
    ]


def _compute_lsh_buckets(texts: list[bytes], similarity: SimilarityConfig) -> pa.Array:
    shingles = _hash_shingles(texts, similarity.shingle_words)
    bands = similarity.bands
    rows_per_band = similarity.rows_per_band
    signatures = compute_signatures(
        [np.unique(bag, return_counts=True) for bag in shingles], bands * rows_per_band
    )
    buckets = np.tile(np.arange(bands, dtype=np.uint64), len(texts))
    for row in signatures.reshape(-1, rows_per_band).T:
        buckets = mix64(buckets * GOLDEN_GAMMA + row)
    columns = (
        pa.array([xxh3_128_digest(bag.tobytes()) for bag in shingles]),
        pa.array([len(bag) for bag in shingles]),
        pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * bands, buckets.view(np.int64)
        ),
    )
    return pa.StructArray.from_arrays(columns, ["digest", "weight", "buckets"])


def _build_multiset_tokens(
    texts: list[bytes], similarity: SimilarityConfig
) -> pa.Array:
    """Offset each shingle hash by its occurrence index, so multiset intersection reduces to set intersection."""
    bags = _hash_shingles(texts, similarity.shingle_words)
    tokens = [
        bag.view(np.int64) + np.arange(len(bag)) - np.searchsorted(bag, bag)
        for bag in bags
    ]
    return pa.array(tokens, pa.list_(pa.int64()))
