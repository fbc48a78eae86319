"""Exact similarity join on product audiences that avoids an all-pairs comparison.

This is a set-similarity join by prefix filtering (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near
duplicate detection", 2008). Each audience is sorted by the number of distinct products a customer viewed, ascending.
Two products with enough overlap must then share customers in both prefixes, so only the prefixes are joined. An
account that views every product sorts last in every audience, which keeps it from inflating the candidate set.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.rows import drop_missing
from tillflow.operators.sequences import Sequences, key_total, running_sum
from tillflow.sources.workspace import materialize

# Fraction of the required overlap that must fall in the prefixes. Higher means longer prefixes but fewer candidates.
_PREFIX_FRACTION = Fraction(1, 2)


def similar_products(
    views: DataFrame, min_similarity: float = 0.3, min_shared: int = 3
) -> DataFrame:
    """Return product pairs with at least `min_shared` common customers and `min_similarity` Jaccard similarity."""
    threshold = Fraction(min_similarity).limit_denominator(10_000)
    if not 0 < threshold <= 1 or min_shared < 1:
        raise ValueError(
            "min_similarity must be above 0 and at most 1, and min_shared at least 1"
        )
    audiences = _rank_audiences(views, min_shared)
    candidates = materialize(_find_candidate_pairs(audiences, threshold, min_shared))
    members = audiences.select("product_name", "customer_id")
    overlaps = (
        candidates.join(members.toDF("product_a", "customer_id"), "product_a")
        .join(
            members.toDF("product_b", "customer_id"),
            ["product_b", "customer_id"],
            "semi",
        )
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared_customers"))
    )
    jaccard = F.col("shared_customers") / (F.col("sizes") - F.col("shared_customers"))
    verified_pairs = overlaps.where(F.col("shared_customers") >= F.col("needed"))
    return verified_pairs.select(
        "product_a", "product_b", "shared_customers", jaccard.alias("similarity")
    )


def _rank_audiences(views: DataFrame, min_size: int) -> DataFrame:
    """Rank each product's customers by selectivity, with the audience `size` and the number ranked `after` each."""
    members = materialize(
        drop_missing(views, "product_name", "customer_id")
        .select("product_name", "customer_id")
        .distinct()
    )
    product_counts = materialize(
        members.groupBy("customer_id").agg(F.count("*").alias("breadth"))
    )
    members_with_counts = materialize(members.join(product_counts, "customer_id"))
    ranked = (
        Sequences.of(members_with_counts, ["product_name"], ["breadth", "customer_id"])
        .scan(place=running_sum(F.lit(1)), size=key_total(F.lit(1)))
        .where(F.col("size") >= min_size)
    )
    remaining_count = (F.col("size") - F.col("place")).alias("after")
    return materialize(
        ranked.rows.select("product_name", "customer_id", "size", remaining_count)
    )


def _find_candidate_pairs(
    audiences: DataFrame, threshold: Fraction, min_shared: int
) -> DataFrame:
    """Return candidate pairs with their summed `sizes` and required overlap (`needed`). Has no false negatives."""

    def min_overlap(count: Column, fraction: Fraction) -> Column:
        return F.greatest(F.lit(min_shared), _ceil_fraction(count, fraction))

    def suffix_length(required_overlap: Column) -> Column:
        return F.greatest(
            required_overlap - _ceil_fraction(required_overlap, _PREFIX_FRACTION),
            F.lit(min_shared - 1),
        )

    prefixes = audiences.where(
        F.col("after") >= suffix_length(min_overlap(F.col("size"), threshold))
    )
    size_sum = F.col("a.size") + F.col("b.size")
    required_overlap = min_overlap(size_sum, threshold / (1 + threshold))
    matches = (
        prefixes.alias("a")
        .join(prefixes.alias("b"), "customer_id")
        .where(
            (F.col("a.product_name") < F.col("b.product_name"))
            & (F.least("a.size", "b.size") >= required_overlap)
            & (F.least("a.after", "b.after") >= suffix_length(required_overlap))
        )
    )
    pairs = matches.groupBy(
        F.col("a.product_name").alias("product_a"),
        F.col("b.product_name").alias("product_b"),
        size_sum.alias("sizes"),
        required_overlap.alias("needed"),
    ).count()
    return pairs.where(
        F.col("count") + suffix_length(F.col("needed")) >= F.col("needed")
    ).drop("count")


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    """Compute `ceil(count * fraction)` using exact integer arithmetic."""
    return F.call_function(
        "div",
        count * fraction.numerator + (fraction.denominator - 1),
        F.lit(fraction.denominator),
    )
