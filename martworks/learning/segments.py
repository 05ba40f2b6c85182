"""Segment customers by ordering behaviour using k-means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    lit,
    log,
    log1p,
    sqrt,
    unix_date,
    when,
)

from martworks.scratch import materialize

SEGMENTS = 5
SEED = 1
MAX_ITERATIONS = 50
# The fit has converged when no centroid moves by more than this many standard deviations.
TOLERANCE = 0.01
POINTS_PER_TASK = 500_000

FEATURE_COLUMNS = ("order_count", "recency_days", "cancelled_share")


def build_customer_features(orders: DataFrame) -> DataFrame:
    """Compute each customer's order count, recency and cancellation rate.

    Recency is the number of days from the customer's last order to the latest order overall.
    """
    per_customer = materialize(
        orders.dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            F.max(unix_date("order_date")).alias("last_day"),
            (count_if(col("status") == "cancelled") / count("*")).alias(
                "cancelled_share"
            ),
        )
    )
    ((last_day,),) = per_customer.agg(F.max("last_day")).collect()
    recency = lit(last_day).cast("int") - col("last_day")
    return per_customer.withColumn("recency_days", recency).select(
        "customer_id", *FEATURE_COLUMNS
    )


def with_segments(features: DataFrame, n_segments: int = SEGMENTS) -> DataFrame:
    """Add a ``segment`` column, numbered from 0 by ascending centroid order count.

    Customers with identical features are clustered as one weighted point. Points are partitioned
    and sorted deterministically, so the segments do not depend on the input file layout.
    """
    weighted = materialize(
        features.groupBy(*FEATURE_COLUMNS).agg(count("*").alias("customers"))
    )
    point_count, scaled_features = _standardise_features(weighted)
    if point_count <= 1:
        return features.withColumn("segment", lit(0))

    points = (
        weighted.repartition(1 + point_count // POINTS_PER_TASK, *FEATURE_COLUMNS)
        .sortWithinPartitions(*FEATURE_COLUMNS)
        .select(array_to_vector(array(*scaled_features)).alias("features"), "customers")
    )
    # Unlike the default solver, the row solver handles finding fewer than k centroids.
    k_means = KMeans(
        k=n_segments, seed=SEED, maxIter=MAX_ITERATIONS, tol=TOLERANCE, solver="row"
    )
    model = k_means.setWeightCol("customers").fit(points)
    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    return features.withColumn(
        "segment", _nearest_centroid_index(scaled_features, centroids)
    )


def _standardise_features(weighted: DataFrame) -> tuple[int, list[Column]]:
    """Return the distinct point count and the features scaled to zero mean and unit variance."""
    features = [log("order_count"), log1p("recency_days"), col("cancelled_share")]

    def mean(value: Column) -> Column:
        return F.sum(value * col("customers")) / F.sum("customers")

    def mean_and_stddev(value: Column) -> Column:
        variance = when(
            F.max(value) > F.min(value), mean(value * value) - mean(value) ** 2
        )
        # Round so that floating-point summation order does not affect the result.
        return array(F.round(mean(value), 9), F.round(sqrt(F.abs(variance)), 9))

    ((point_count, *stats),) = weighted.agg(
        count("*"), *map(mean_and_stddev, features)
    ).collect()
    return point_count, [
        (feature - feature_mean) / stddev if stddev else lit(0.0)
        for feature, (feature_mean, stddev) in zip(features, stats)
    ]


def _nearest_centroid_index(
    point: Sequence[Column], centroids: Sequence[Sequence[float]]
) -> Column:
    """Return the zero-based index of the centroid nearest to ``point``."""
    distances = array(
        *(sum((x - c) ** 2 for x, c in zip(point, centroid)) for centroid in centroids)
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")
