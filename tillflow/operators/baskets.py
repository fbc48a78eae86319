"""Frequent itemset mining for market basket analysis, using the Apriori algorithm.

The working table has one row per frequent itemset and basket that contains it, with products encoded as ascending
numeric IDs. Two itemsets in a basket that differ only in their last item are joined into a candidate of the next size.
No basket is collected into one row or has to be self-joined in one task, and no candidate exceeds the requested size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.times import utc_date
from tillflow.operators.events import purchases
from tillflow.operators.rows import union_by_name
from tillflow.session import get_shuffle_partitions
from tillflow.sources.workspace import materialize

BLOCK_SIZE = 128


def find_frequent_itemsets(
    sales: DataFrame,
    min_baskets: int = 3,
    max_size: int = 4,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return all itemsets of 2 to `max_size` products that occur in at least `min_baskets` baskets, with their lift.

    A basket is one customer's purchases on one UTC date. `block_size` affects only how work is distributed.
    """
    if max_size < 2:
        raise ValueError(f"max_size must be at least 2, got {max_size}")
    basket_key = F.concat_ws(" ", utc_date("event_time"), "customer_id").alias("basket")
    items = materialize(
        purchases(sales, "product_name").select(basket_key, "product_name").distinct()
    )
    total_baskets = F.lit(items.select("basket").distinct().count() or 1)
    frequent_items = (
        items.groupBy("product_name").count().where(F.col("count") >= min_baskets)
    )
    products = materialize(
        frequent_items.withColumn("number", F.monotonically_increasing_id())
    )

    occurrences = items.join(products, "product_name").select(
        "basket", F.array("number").alias("members")
    )
    levels = []
    for size in range(2, max_size + 1):
        candidates = extend_itemsets(materialize(occurrences), block_size)
        # Prune candidates with an infrequent subset. The two parent subsets are already known to be frequent.
        for index in range(size - 2):
            subset = F.array_remove("members", F.col("members")[index])
            candidates = candidates.join(
                levels[-1].selectExpr("members AS subset"),
                subset == F.col("subset"),
                "semi",
            )
        support_counts = candidates.groupBy("members").agg(
            F.count("*").alias("basket_count")
        )
        levels.append(
            materialize(support_counts.where(F.col("basket_count") >= min_baskets))
        )
        occurrences = candidates.join(levels[-1], "members", "semi")

    itemset_products = (
        union_by_name(*levels)
        .withColumn("number", F.explode("members"))
        .join(products, "number")
    )
    itemsets = itemset_products.groupBy("members", "basket_count").agg(
        F.sort_array(F.collect_list("product_name")).alias("products"),
        F.product(F.col("count") / total_baskets).alias("chance"),
    )
    lift = (F.col("basket_count") / (F.col("chance") * total_baskets)).alias("lift")
    return itemsets.select(
        "products", F.size("members").alias("set_size"), "basket_count", lift
    )


def extend_itemsets(occurrences: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Generate candidates by joining itemsets (`members`) in the same `basket` that differ only in their last item.

    Last items are hashed into blocks of about `block_size`, and each pair of blocks forms a separate join key.
    A typical basket fits in one block.
    """
    prefix = F.slice("members", 1, F.size("members") - 1).alias("stem")
    split_itemsets = occurrences.select(
        "basket", prefix, F.element_at("members", -1).alias("last")
    )
    block_counts = split_itemsets.groupBy("basket", "stem").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    with_block_counts = split_itemsets.join(
        materialize(block_counts.where("blocks > 1")), ["basket", "stem"], "left"
    ).fillna({"blocks": 1})
    left = with_block_counts.selectExpr(
        "*",
        "pmod(xxhash64(last), blocks) AS own",
        "explode(sequence(0, blocks - 1)) AS other",
    )

    # The join output is much larger than its input, so set the partition count explicitly instead of relying on AQE.
    join_keys = ["basket", "stem", "own", "other"]
    num_partitions = get_shuffle_partitions(occurrences.sparkSession)
    right = left.selectExpr(
        "basket", "stem", "other AS own", "own AS other", "last AS addition"
    )
    pairs = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys), join_keys
    )
    return pairs.where("last < addition").selectExpr(
        "basket", "concat(stem, array(last, addition)) AS members"
    )
