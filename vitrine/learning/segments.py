"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from vitrine.learning.training import SEED, repartition_deterministically

NUM_SEGMENTS = 5
RFM_COLUMNS = ("recency_days", "order_count", "spend")


def segment_customers(
    profiles: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Add a k-means ``segment`` to each customer profile, with segments numbered in ascending order of spend.

    Features are log-transformed so that an outlier such as a reseller does not get a segment of its own.
    """
    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in RFM_COLUMNS
    ]
    row_count, means, stddevs = profiles.agg(
        count("*"),
        array(*map(avg, log_features)),
        array(*map(stddev_pop, log_features)),
    ).first()
    if row_count == 0:
        return profiles.withColumn("segment", lit(0))

    scaled_features = [_z_score(*args) for args in zip(log_features, means, stddevs)]
    train_df = profiles.select(
        "id_cliente", array_to_vector(array(*scaled_features)).alias("features")
    )
    # Unlike the block solver, the row solver handles fewer distinct points than clusters.
    estimator = KMeans(k=num_segments, seed=SEED, maxIter=50, tol=0.005, solver="row")
    model = estimator.fit(
        repartition_deterministically(train_df, "id_cliente", row_count)
    )
    centroids = sorted(
        (centroid.round(9).tolist() for centroid in model.clusterCenters()),
        key=lambda c: c[::-1],
    )
    distances = array(
        *[
            sum((x - c) ** 2 for x, c in zip(scaled_features, centroid))
            for centroid in centroids
        ]
    )
    return profiles.withColumn(
        "segment", (array_position(distances, array_min(distances)) - 1).cast("int")
    )


def _z_score(value: Column, mean: float, stddev: float) -> Column:
    """Standardize ``value``, rounding the statistics to remove floating-point noise from summation order."""
    mean, stddev = round(mean, 9), round(stddev, 9)
    return (value - mean) / stddev if stddev else lit(0.0)
