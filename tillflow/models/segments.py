"""Customer segmentation by purchasing behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.customers import compute_rfm_metrics
from tillflow.sources.workspace import cached

_RFM_COLUMNS = ("recency_days", "frequency", "monetary")
_CELLS_PER_STDDEV = 20
# K-means converges when no center moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.01


def segment_customers(
    sales: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster customers with k-means on their log-transformed, standardized RFM metrics.

    Customers are first binned into a fine grid. K-means then runs on the weighted cells, whose number grows very
    slowly with the customer count. Segments are numbered in ascending order of spend.
    """
    customers = compute_rfm_metrics(sales)
    features = _standardize_features(
        customers, [F.log1p(name) for name in _RFM_COLUMNS]
    )
    if not features:
        return customers.withColumn("segment", F.lit(0))

    grid_cells = customers.groupBy(
        *(F.floor(feature * _CELLS_PER_STDDEV) for feature in features)
    ).agg(
        array_to_vector(F.array(*map(F.avg, features))).alias("features"),
        F.count("*").alias("customers"),
    )
    with cached(grid_cells.select("features", "customers")) as training_data:
        model = KMeans(
            k=num_segments,
            weightCol="customers",
            maxIter=100,
            tol=_CONVERGENCE_TOLERANCE,
            seed=seed,
        ).fit(training_data)
    centers = sorted(
        (center.tolist() for center in model.clusterCenters()),
        key=lambda center: center[::-1],
    )
    distances = F.array(
        *(
            sum((feature - coord) ** 2 for feature, coord in zip(features, center))
            for center in centers
        )
    )
    return customers.withColumn(
        "segment", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


def _standardize_features(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance, dropping constant features since they carry no information."""
    stats = df.agg(
        *(
            F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
            for col in features
        )
    ).first()
    return [
        (feature - mean) / stddev
        for feature, (mean, stddev, has_variance) in zip(features, stats)
        if has_variance
    ]
