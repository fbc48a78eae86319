"""Demand forecasting and price elasticity models."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.money import exceeds, finite
from tillflow.functions.times import DAY, utc_midnight, utc_date
from tillflow.operators.rows import drop_missing
from tillflow.operators.trends import build_daily_series
from tillflow.sources.workspace import materialize

_DAYS_PER_WEEK = 7
_HALF_LIFE_DAYS = 28
# Ridge penalties, in days of observations, that shrink the trend and weekly seasonality toward zero.
_TREND_PRIOR, _WEEKDAY_PRIOR = 5.0, 0.1
# Huber threshold in log units. Days with larger residuals, such as flash sales or outages, are downweighted.
_RESIDUAL_SCALE = 0.1
_IRLS_ITERATIONS = 30


def forecast_demand(
    sales: DataFrame, catalog: DataFrame, start_date: date
) -> DataFrame:
    """Forecast units per category for the seven UTC days from `start_date`, alongside actual and prior-week units.

    Individual categories are too noisy to estimate trend and seasonality, so the model is fitted to daily totals and
    allocated to categories by their share of units. All history is used, weighted with a four-week half-life.
    """
    end_date = start_date + (_DAYS_PER_WEEK - 1) * DAY
    valid_sales = sales.where(
        (F.col("quantity") > 0) & (F.col("event_time") < utc_midnight(end_date + DAY))
    )
    product_units = valid_sales.groupBy(
        "product_name", utc_date("event_time").alias("day")
    ).agg(F.sum("quantity").alias("units"))
    by_category = product_units.join(
        drop_missing(catalog, "category"), "product_name"
    ).groupBy("category", "day")
    daily_units = materialize(by_category.agg(F.sum("units").alias("units")))
    history = daily_units.where(F.col("day") < start_date)

    day_offset = F.datediff("day", F.lit(start_date))
    offsets, totals = np.reshape(
        sorted(history.groupBy(day_offset).agg(F.sum("units")).collect()), (-1, 2)
    ).T
    latest_offset = int(max(offsets, default=0))
    weights = 2 ** ((offsets - latest_offset) / _HALF_LIFE_DAYS)
    forecast_factors = (
        _forecast_next_week(offsets, totals, weights) / (totals @ weights or 1)
    ).tolist()

    decay_weight = F.pow(2, (day_offset - latest_offset) / _HALF_LIFE_DAYS)
    category_levels = history.groupBy("category").agg(
        F.sum(F.col("units") * decay_weight).alias("level")
    )
    actuals = build_daily_series(
        daily_units,
        ["category"],
        F.col("day"),
        F.col("units"),
        start_date - _DAYS_PER_WEEK * DAY,
        end_date,
    )
    last_week_units = F.lag("amount", _DAYS_PER_WEEK).over(
        Window.partitionBy("category").orderBy("day")
    )
    forecast_days = actuals.withColumn("last_week_units", last_week_units).where(
        F.col("day") >= start_date
    )
    return forecast_days.join(category_levels, "category").select(
        "category",
        F.col("day").alias("forecast_date"),
        (F.col("level") * F.get(F.lit(forecast_factors), day_offset)).alias(
            "forecast_units"
        ),
        F.col("amount").alias("actual_units"),
        "last_week_units",
    )


def price_elasticity(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate elasticity per category by regressing ln(quantity) on ln(price) with product fixed effects.

    With fixed effects, the slope is the sum of within-product covariances over the sum of within-product variances,
    so no design matrix is needed. Sales priced outside the catalog's range are excluded.
    """
    price = F.col("unit_price")
    # Pre-aggregate identical sales so that best sellers do not become hot keys in the join.
    observations = (
        sales.where((F.col("quantity") > 0) & exceeds(price, 0))
        .groupBy("product_name", price, "quantity")
        .count()
    )
    in_range = price.between(
        F.coalesce(finite("price_min"), price), F.coalesce(finite("price_max"), price)
    )
    observations = materialize(
        observations.join(drop_missing(catalog, "category"), "product_name").where(
            in_range
        )
    )

    # Normalizing by each product's minimum keeps the sums small, and exactly 0 for constant values.
    by_product = observations.groupBy("product_name")
    baselines = materialize(
        by_product.agg(
            F.min(price).alias("base_price"), F.min("quantity").alias("base_quantity")
        )
    )
    n = F.col("count")
    x = F.log(price / F.col("base_price"))
    y = F.log(F.col("quantity") / F.col("base_quantity"))
    product_stats = (
        observations.join(baselines, "product_name")
        .groupBy(F.struct("category", "product_name").alias("product"))
        .agg(
            F.sum(n).alias("sales"),
            (F.sum(n * x * y) - F.sum(n * x) * F.sum(n * y) / F.sum(n)).alias(
                "covariation"
            ),
            (F.sum(n * x * x) - F.sum(n * x) * F.sum(n * x) / F.sum(n)).alias(
                "variation"
            ),
        )
    )
    return product_stats.groupBy("product.category").agg(
        F.sum("sales").alias("sale_count"),
        F.count("*").alias("product_count"),
        F.try_divide(F.sum("covariation"), F.sum("variation")).alias("elasticity"),
    )


def _forecast_next_week(
    offsets: np.ndarray, totals: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Forecast totals for days 0 to 6 from earlier trading days, using a log-linear trend with weekday seasonality."""
    latest_offset = max(offsets, default=0)

    def build_design_matrix(days: np.ndarray, trend_days: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                np.ones(len(days)),
                trend_days / _DAYS_PER_WEEK,
                days[:, None] % _DAYS_PER_WEEK == np.arange(_DAYS_PER_WEEK),
            ]
        )

    design = build_design_matrix(offsets, offsets - latest_offset)
    log_totals = np.log(totals)
    irls_weights = weights
    penalty = np.diag([0, _TREND_PRIOR, *[_WEEKDAY_PRIOR] * _DAYS_PER_WEEK])
    for _ in range(_IRLS_ITERATIONS):
        coefficients = np.linalg.pinv(design.T * irls_weights @ design + penalty) @ (
            design.T * irls_weights @ log_totals
        )
        irls_weights = (
            weights
            * _RESIDUAL_SCALE
            / np.maximum(np.abs(log_totals - design @ coefficients), _RESIDUAL_SCALE)
        )
    # The trend is not extrapolated across any gap since the last trading day.
    return np.exp(
        build_design_matrix(np.arange(_DAYS_PER_WEEK), np.arange(1, _DAYS_PER_WEEK + 1))
        @ coefficients
    )
