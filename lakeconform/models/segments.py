"""Segment users by the time of day at which they listen."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, count_if, floor, hour, lit

from lakeconform.runtime import materialize

# Six-hour buckets, starting at midnight UTC.
DAY_PARTS = ("night", "morning", "afternoon", "evening")
_MAX_FIT_ATTEMPTS = 20


def day_part_shares(plays_df: DataFrame) -> DataFrame:
    """Compute each user's share of plays in each part of the day."""
    day_part = floor(hour("played_at") / 6)
    shares = (
        (count_if(day_part == index) / count("*")).alias(name)
        for index, name in enumerate(DAY_PARTS)
    )
    return plays_df.groupBy("user_id").agg(*shares)


def with_segment(
    shares_df: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Add each user's k-means ``segment``. Users with equal shares are fitted as one weighted point."""
    features = array_to_vector(array(*DAY_PARTS))
    users_df = materialize(shares_df, "day-parts")
    points_df = (
        users_df.groupBy(*DAY_PARTS)
        .count()
        .sortWithinPartitions(*DAY_PARTS)
        .withColumn("features", features)
    )
    num_clusters = points_df.limit(num_segments).count()
    if num_clusters < 2:
        return users_df.withColumn("segment", lit(0))
    return (
        _fit(points_df, num_clusters, seed)
        .transform(users_df.withColumn("features", features))
        .drop("features")
    )


def _fit(points_df: DataFrame, num_clusters: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed in the rare case that a cluster ends up empty."""
    kmeans = KMeans(
        k=num_clusters,
        initMode="random",
        maxIter=200,
        weightCol="count",
        predictionCol="segment",
    )
    for attempt in range(_MAX_FIT_ATTEMPTS):
        model = kmeans.setSeed(seed + attempt).fit(points_df)
        if all(model.summary.clusterSizes):
            return model
    raise RuntimeError(
        f"k-means left a segment empty in each of {_MAX_FIT_ATTEMPTS} attempts"
    )
