"""Customer segmentation using k-means on recency, order count and revenue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import clamp_to_finite
from tillhouse.sources.scratch import materialize


def standardize(df: DataFrame, columns: Sequence[Column]) -> list[Column]:
    """Scale each column to mean 0 and standard deviation 1 over ``df``; constant columns become 0."""
    stats = df.agg(
        *(F.struct(F.avg(column), F.stddev_pop(column)) for column in columns)
    ).first()
    return [
        (column - mean) / stddev if stddev else F.lit(0.0)
        for column, (mean, stddev) in zip(columns, stats)
    ]


def segment_customers(
    activity: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Add a ``segment`` to ``customer_activity``, numbered from 0 in ascending order of revenue."""
    activity = materialize(activity)
    if activity.isEmpty():
        return activity.withColumn("segment", F.lit(0))
    features = [
        F.col("recency_days"),
        F.log1p("order_count"),
        F.log1p(clamp_to_finite(F.greatest("revenue", F.lit(0.0)))),
    ]
    feature_vector = array_to_vector(F.array(standardize(activity, features)))
    features_df = activity.withColumn("point", feature_vector)
    model = KMeans(
        k=num_segments, featuresCol="point", maxIter=100, tol=0.01, seed=seed
    ).fit(features_df)

    centers = model.clusterCenters()
    clusters_by_revenue = sorted(
        range(len(centers)), key=lambda cluster: centers[cluster][-1]
    )
    cluster_to_segment = F.lit(
        [clusters_by_revenue.index(cluster) for cluster in range(len(centers))]
    )
    segment = cluster_to_segment[F.col("prediction")].alias("segment")
    return model.transform(features_df).select(*activity.columns, segment)
