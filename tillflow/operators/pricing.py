"""Validation and comparison of prices and sale totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.columns import with_pushdown_barrier
from tillflow.functions.money import exceeds, finite, from_cents, line_total, to_cents
from tillflow.functions.times import utc_week
from tillflow.operators.alerts import HIGH_TICKET_THRESHOLD
from tillflow.operators.quantiles import quantile, ranked_values
from tillflow.operators.rows import drop_missing, nullify_non_finite
from tillflow.sources.workspace import materialize


def with_line_total(sales: DataFrame) -> DataFrame:
    """Add `line_total`, the expected total based on unit price and quantity."""
    return nullify_non_finite(sales).withColumn(
        "line_total", with_pushdown_barrier(line_total("unit_price", "quantity"))
    )


def audit_totals(sales: DataFrame) -> DataFrame:
    """Return sales whose total differs from price times quantity, or that lack the values needed to check it."""
    difference_cents = to_cents("total") - to_cents("line_total")
    finding = (
        F.when(F.isnull("line_total"), "not_computable")
        .when(F.isnull("total"), "missing_total")
        .when(~difference_cents.eqNullSafe(0), "mismatch")
    )
    sale_totals = with_line_total(
        sales.select("event_id", "platform", "quantity", "unit_price", "total")
    )
    return drop_missing(
        sale_totals.withColumns(
            {"difference": from_cents(difference_cents), "finding": finding}
        ),
        "finding",
    )


def find_price_outliers(
    sales: DataFrame, catalog: DataFrame, tolerance: float = 2.0
) -> DataFrame:
    """Return sales priced outside the catalog range. A missing bound is set a factor of `tolerance` from the median."""
    sales = drop_missing(sales, "product_name", "unit_price")
    prices_by_product = ranked_values(sales, ["product_name"], "unit_price").groupBy(
        "product_name"
    )
    price_stats = prices_by_product.agg(
        quantile("unit_price", 1, 2).alias("median_price"),
        F.min("unit_price").alias("lowest"),
        F.max("unit_price").alias("highest"),
    )
    bounds = price_stats.join(catalog, "product_name", "left").withColumns(
        {
            "lower_bound": F.coalesce(
                finite("price_min"), F.col("median_price") / tolerance
            ),
            "upper_bound": F.coalesce(
                finite("price_max"), F.col("median_price") * tolerance
            ),
        }
    )
    bound_columns = ("median_price", "lower_bound", "upper_bound")
    outlier_products = bounds.where(
        (F.col("lowest") < F.col("lower_bound"))
        | (F.col("highest") > F.col("upper_bound"))
    )
    price = F.col("unit_price")
    direction = F.when(price < F.col("lower_bound"), "low").when(
        price > F.col("upper_bound"), "high"
    )
    sales_with_bounds = sales.join(
        materialize(outlier_products.select("product_name", *bound_columns)),
        "product_name",
    ).select(
        "event_id",
        "platform",
        "product_name",
        "unit_price",
        *bound_columns,
        direction.alias("direction")
    )
    return drop_missing(sales_with_bounds, "direction")


def price_gaps(sales: DataFrame) -> DataFrame:
    """Return the lowest- and highest-priced platform per product and UTC week, using each platform's latest sale."""
    valid_sales = drop_missing(sales, "platform", "product_name", "event_time")
    latest_sales = (
        valid_sales.where(exceeds("unit_price", 0) & (F.col("quantity") > 0))
        .groupBy("product_name", utc_week("event_time").alias("week_start"), "platform")
        .agg(
            F.min(
                F.struct(
                    -F.unix_micros("event_time"), to_cents("unit_price").alias("cents")
                )
            ).alias("sale")
        )
    )
    cents = F.col("sale.cents")
    weekly_gaps = latest_sales.groupBy("product_name", "week_start").agg(
        F.count("*").alias("platform_count"),
        F.min_by("platform", F.struct(cents, "platform")).alias("cheapest_platform"),
        from_cents(F.min(cents)).alias("lowest_price"),
        F.min_by("platform", F.struct(-cents, "platform")).alias("dearest_platform"),
        from_cents(F.max(cents)).alias("highest_price"),
        from_cents(F.max(cents) - F.min(cents)).alias("price_gap"),
    )
    return weekly_gaps.where(F.col("platform_count") > 1)


def ticket_percentiles(
    sales: DataFrame, above: float = HIGH_TICKET_THRESHOLD
) -> DataFrame:
    """Compute exact percentiles of sale totals per platform, plus the count and revenue of high-ticket sales."""
    high_ticket_count = F.when(F.col("total") > above, F.col("copies")).otherwise(0)
    ranked_totals = ranked_values(
        drop_missing(sales, "platform", "total"), ["platform"], "total"
    )
    return ranked_totals.groupBy("platform").agg(
        F.sum("copies").alias("sale_count"),
        quantile("total", 1, 2).alias("p50"),
        quantile("total", 9, 10).alias("p90"),
        quantile("total", 99, 100).alias("p99"),
        quantile("total", 999, 1000).alias("p999"),
        F.sum(high_ticket_count).alias("high_ticket_count"),
        from_cents(F.sum(high_ticket_count * to_cents("total"))).alias(
            "high_ticket_revenue"
        ),
    )
