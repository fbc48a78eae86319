"""Product analytics queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillflow.maintenance.history import rebuild_category_history
from tillflow.models import demand
from tillflow.operators import baskets, pricing, products, similarity, sketches, traffic
from tillflow.plans.periods import LAST_WEEK_START
from tillflow.sources.dataset import Dataset
from tillflow.sources.lake import Lake

_LAST_MONDAY = LAST_WEEK_START.date()


def weekly_category_top_products(
    spark: SparkSession, folder: str, top_n: int = 5
) -> DataFrame:
    """Return the top products by revenue per category and week, with their previous week's rank."""
    dataset = Dataset(spark, folder)
    return products.weekly_top_products_by_category(
        dataset.sales.read(), dataset.catalog.read(), top_n
    )


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all products by revenue and classify them as A, B or C by cumulative share."""
    return products.abc_classes(Dataset(spark, folder).sales.read())


def platform_price_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each product's weekly selling price across platforms."""
    return pricing.price_gaps(Dataset(spark, folder).sales.read())


def product_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the view-to-purchase conversion funnel per product and platform."""
    dataset = Dataset(spark, folder)
    return products.conversion_funnel(dataset.views.read(), dataset.sales.read())


def product_category_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product category history dimension table, with the revenue earned under each category."""
    dataset = Dataset(spark, folder)
    lake = Lake.scratch(spark)
    rebuild_category_history(
        lake, dataset.views.read(), dataset.stock.read(), dataset.sales.read()
    )
    return lake.read("product_categories")


def approx_most_viewed_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find the products with a large share of each week's views (heavy hitters) without counting every product."""
    return sketches.most_viewed_products(Dataset(spark, folder).views.read())


def similar_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find product pairs viewed by mostly the same customers, to recommend as substitutes."""
    return similarity.similar_products(Dataset(spark, folder).views.read())


def product_navigation_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank products by their centrality in visitors' navigation paths."""
    return traffic.navigation_rank(Dataset(spark, folder).views.read())


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find sets of products that are frequently bought together, as bundle candidates."""
    return baskets.find_frequent_itemsets(Dataset(spark, folder).sales.read())


def category_demand_forecast(
    spark: SparkSession, folder: str, start_date: date = _LAST_MONDAY
) -> DataFrame:
    """Forecast daily units sold per category for one week, alongside the actuals."""
    dataset = Dataset(spark, folder)
    return demand.forecast_demand(
        dataset.sales.read(), dataset.catalog.read(), start_date
    )


def price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the price elasticity of quantity per sale for each category."""
    dataset = Dataset(spark, folder)
    return demand.price_elasticity(dataset.sales.read(), dataset.catalog.read())
