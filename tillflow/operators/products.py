"""Product rankings, conversion funnels and category history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.money import exceeds, from_cents, to_cents
from tillflow.functions.times import utc_week
from tillflow.operators.rows import drop_missing, union_by_name
from tillflow.operators.sequences import (
    Sequences,
    following,
    key_total,
    previous,
    running_sum,
)
from tillflow.sources.workspace import materialize


def latest_totals(product_days: DataFrame) -> DataFrame:
    """Deduplicate running totals by `platform`, `sale_date` and `product`, keeping the one with the most sales."""
    by_product = product_days.groupBy("platform", "sale_date", "product")
    return by_product.agg(
        F.max_by("revenue", "sale_count").alias("revenue"),
        F.max("sale_count").alias("sale_count"),
    )


def daily_top_products(product_days: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top products per platform and day, given `revenue` per `platform`, `sale_date` and `product`.

    Spark applies the limit in each task before the shuffle, so even a large platform shuffles only a few rows.
    """
    rank_window = Window.partitionBy("platform", "sale_date").orderBy(
        F.desc("revenue"), "product"
    )
    top_products = product_days.withColumn(
        "place", F.row_number().over(rank_window)
    ).where(F.col("place") <= top_n)
    return top_products.select("platform", "sale_date", "place", "product", "revenue")


def weekly_top_products_by_category(
    sales: DataFrame, catalog: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top products per category and UTC week, with their previous week's rank even if outside `top_n`."""
    weekly_revenue = (
        drop_missing(sales, "product_name", "event_time", "total")
        .groupBy("product_name", utc_week("event_time").alias("week_start"))
        .agg(F.sum(to_cents("total")).alias("cents"))
    )
    categories = drop_missing(catalog, "category").select("product_name", "category")
    weekly_revenue = materialize(
        weekly_revenue.join(categories, "product_name").withColumnRenamed(
            "product_name", "product"
        )
    )
    sort_key = F.struct((-F.col("cents")).alias("shortfall"), "product")
    rank_window = Window.partitionBy("week_start", "category").orderBy(sort_key)
    top_products = weekly_revenue.withColumn(
        "place", F.row_number().over(rank_window)
    ).where(F.col("place") <= top_n)

    # Derive each previous rank by counting the products that sort at or before it, to avoid ranking every product.
    previous_week = weekly_revenue.select(
        F.date_add("week_start", 7).alias("week_start"),
        "category",
        sort_key.alias("rival"),
    )
    previous_sort_keys = previous_week.select(
        "week_start", "rival.product", F.col("rival").alias("own")
    )
    top_products = materialize(
        top_products.join(previous_sort_keys, ["week_start", "product"], "left")
    )
    ranked_at_or_above = previous_week.join(
        top_products, ["week_start", "category"]
    ).where(F.col("rival") <= F.col("own"))
    return (
        union_by_name(top_products, ranked_at_or_above)
        .groupBy(
            "week_start",
            "category",
            "place",
            "product",
            from_cents("cents").alias("revenue"),
        )
        .agg(F.nullif(F.count("rival"), F.lit(0)).cast("int").alias("previous_place"))
    )


def abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by the revenue share of higher-ranked products."""
    product_revenue = (
        drop_missing(sales, "product_name", "total")
        .groupBy(F.col("product_name").alias("product"))
        .agg(F.sum(to_cents("total")).alias("cents"))
    )
    positive_revenue = materialize(
        product_revenue.where(F.col("cents") > 0)
    ).withColumn("shortfall", -F.col("cents"))
    ranked = Sequences.of(positive_revenue, [], ["shortfall", "product"]).scan(
        place=running_sum(F.lit(1)),
        cents_so_far=running_sum("cents"),
        all_cents=key_total("cents"),
    )

    def is_prior_share_below(percent: int) -> Column:
        return (F.col("cents_so_far") - F.col("cents")) * 100 < F.col(
            "all_cents"
        ) * percent

    return ranked.rows.select(
        "product",
        from_cents("cents").alias("revenue"),
        "place",
        (F.col("cents_so_far").cast("double") / F.col("all_cents")).alias(
            "cumulative_share"
        ),
        F.when(is_prior_share_below(a_percent), "A")
        .when(is_prior_share_below(b_percent), "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def conversion_funnel(views: DataFrame, sales: DataFrame) -> DataFrame:
    """Count views, sales and customers per platform and product, and compute the view-to-purchase conversion rate."""
    group_keys = ("platform", "product_name")

    def select_funnel_stage(events: DataFrame, time_alias: str) -> DataFrame:
        return drop_missing(events, *group_keys, "event_time").select(
            *group_keys, "customer_id", F.col("event_time").alias(time_alias)
        )

    customer_activity = (
        union_by_name(
            select_funnel_stage(views, "viewed_at"),
            select_funnel_stage(sales.where(exceeds("total", 0)), "bought_at"),
        )
        .groupBy(*group_keys, "customer_id")
        .agg(
            F.count("viewed_at").alias("views"),
            F.count("bought_at").alias("sales"),
            (F.max("bought_at") >= F.min("viewed_at")).alias("converted"),
        )
    )
    has_customer_id = F.col("customer_id").isNotNull()
    funnel = customer_activity.groupBy(*group_keys).agg(
        F.sum("views").alias("view_count"),
        F.sum("sales").alias("sale_count"),
        F.count_if(has_customer_id & (F.col("views") > 0)).alias("viewers"),
        F.count_if(has_customer_id & (F.col("sales") > 0)).alias("buyers"),
        F.count_if(has_customer_id & F.col("converted")).alias("converted_viewers"),
    )
    return funnel.withColumn(
        "conversion_rate", F.try_divide("converted_viewers", "viewers")
    )


def category_history(views: DataFrame, stock: DataFrame, sales: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of product categories, with revenue for each `[valid_from, valid_to)` period.

    Sales and category observations are unioned into one timeline, so a period's revenue is the difference between two
    running totals. This avoids a range join.
    """
    observation_columns = ("product_name", "event_time", "category")
    observations = drop_missing(
        union_by_name(
            views.select(*observation_columns), stock.select(*observation_columns)
        ),
        *observation_columns
    )
    # Most products never change category, so only their first observation is needed.
    first_observations = materialize(
        observations.groupBy("product_name", "category").agg(
            F.min("event_time").alias("event_time")
        )
    )
    changed_products = materialize(
        first_observations.groupBy("product_name").count().where(F.col("count") > 1)
    )
    timeline = union_by_name(
        first_observations,
        materialize(observations.join(changed_products, "product_name", "semi")),
        drop_missing(sales, "product_name", "event_time").select(
            "product_name", "event_time", "total"
        ),
    )
    prior_revenue_cents = F.col("earned") - F.col("cents")
    category_changes = (
        Sequences.of(timeline, ["product_name"], ["event_time"])
        .merge_ties(
            category=F.max("category"),
            cents=F.coalesce(F.sum(to_cents("total")), F.lit(0)),
        )
        .scan(
            category_before=previous("category"),
            earned=running_sum("cents"),
            earned_ever=key_total("cents"),
        )
        .where(
            F.col("category").isNotNull()
            & ~F.col("category").eqNullSafe(F.col("category_before"))
        )
        .rows.select(
            *observation_columns,
            prior_revenue_cents.alias("earned_before"),
            "earned_ever"
        )
    )
    periods = Sequences.of(
        materialize(category_changes), ["product_name"], ["event_time"]
    ).scan(valid_to=following("event_time"), earned_by_end=following("earned_before"))
    revenue = from_cents(
        F.coalesce("earned_by_end", "earned_ever") - F.col("earned_before")
    )
    return periods.rows.select(
        "product_name",
        F.col("event_time").alias("valid_from"),
        "valid_to",
        "category",
        revenue.alias("revenue"),
    )
