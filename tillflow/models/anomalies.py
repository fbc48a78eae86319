"""Anomaly scoring for sales against per-product and per-customer baselines.

Each baseline is the median and spread of the log-transformed values, which are robust to the outliers being
detected. Scores are robust z-scores: the distance from the median divided by the spread.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.money import exceeds
from tillflow.operators.rows import drop_missing

REVIEW_THRESHOLD = 4.0

# Spread estimates are shrunk toward a prior weighted as `_PRIOR_SALES` observations, then floored at a minimum.
_PRIOR_SPREAD = {"unit_price": 0.25, "quantity": 0.5, "total": 1.5}
_MIN_SPREAD = {"unit_price": 0.1, "quantity": 0.5, "total": 0.75}
_PRIOR_SALES = 5
# Expected log-scale deviation of a total from price times quantity, due to discounts and shipping.
_ARITHMETIC_SPREAD = 0.1
_IQR_PER_STDDEV = 1.349


def product_norms(sales: DataFrame) -> DataFrame:
    """Compute the log-scale median and spread of unit price and quantity for each product."""
    return (
        drop_missing(sales, "product_name")
        .groupBy("product_name")
        .agg(
            *_compute_center_and_spread("unit_price"),
            *_compute_center_and_spread("quantity"),
        )
    )


def customer_norms(sales: DataFrame) -> DataFrame:
    """Compute the log-scale median and spread of sale totals for each customer."""
    return (
        drop_missing(sales, "customer_id")
        .groupBy("customer_id")
        .agg(*_compute_center_and_spread("total"))
    )


def score_sales(
    sales: DataFrame,
    product_stats: DataFrame,
    customer_stats: DataFrame,
    review_threshold: float = REVIEW_THRESHOLD,
) -> DataFrame:
    """Add four component scores, their maximum as `anomaly_score`, the top component as `reason`, and `needs_review`.

    `product_stats` and `customer_stats` are the baselines from `product_norms` and `customer_norms`. The price score
    is two-sided, while quantity and customer spend only flag high values. Refunds are scored by absolute value. A
    component is null when its value or baseline is missing.
    """
    log_residual = _log_magnitude(F.col("total")) - _log_magnitude(
        F.col("unit_price") * F.col("quantity")
    )
    components = {
        "price": F.abs(_robust_z_score("unit_price")),
        "quantity": _clip_at_zero(_robust_z_score("quantity")),
        "spend": _clip_at_zero(_robust_z_score("total")),
        "arithmetic": F.abs(log_residual) / _ARITHMETIC_SPREAD,
    }
    reason = F.coalesce(
        *(
            F.when(F.col(f"{name}_score") == F.col("anomaly_score"), name)
            for name in components
        )
    )
    return (
        sales.join(product_stats, "product_name", "left")
        .join(customer_stats, "customer_id", "left")
        .select(
            *sales.columns,
            *(score.alias(f"{name}_score") for name, score in components.items()),
        )
        .withColumn(
            "anomaly_score",
            F.greatest(F.lit(0.0), *(f"{name}_score" for name in components)),
        )
        .withColumns(
            {
                "reason": reason,
                "needs_review": F.col("anomaly_score") > review_threshold,
            }
        )
    )


def _compute_center_and_spread(measure: str) -> tuple[Column, Column]:
    log_value = F.when(exceeds(measure, 0), F.log(measure))
    quartiles = F.percentile_approx(log_value, [0.25, 0.5, 0.75], 200)
    n = F.count(log_value)
    sample_spread = (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV
    spread = F.sqrt(
        (n * sample_spread**2 + _PRIOR_SALES * _PRIOR_SPREAD[measure] ** 2)
        / (n + _PRIOR_SALES)
    )
    floored_spread = F.greatest(spread, F.lit(_MIN_SPREAD[measure]))
    return quartiles[1].alias(f"{measure}_center"), floored_spread.alias(
        f"{measure}_spread"
    )


def _robust_z_score(measure: str) -> Column:
    return (_log_magnitude(F.col(measure)) - F.col(f"{measure}_center")) / F.col(
        f"{measure}_spread"
    )


def _clip_at_zero(score: Column) -> Column:
    return F.when(score < 0, 0.0).otherwise(score)


def _log_magnitude(value: Column) -> Column:
    """Return the log of the absolute value, treating magnitudes below one cent as 0.01."""
    return F.log(F.when(F.abs(value) < 0.01, 0.01).otherwise(F.abs(value)))
