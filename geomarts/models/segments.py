"""Audience segmentation by user activity, travel and subscriptions."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.functions.clock import day_of
from geomarts.operators.skew import lookup_join
from geomarts.sources.scratch import materialize
from geomarts.travel.history import find_arrivals

COUNT_COLUMNS = ["events", "active_days", "travel_count", "channels"]

_RESTARTS = 4


def user_counts(activity: DataFrame, channels: DataFrame) -> DataFrame:
    """Count events, active days, city arrivals and subscribed channels for each active user."""
    travel_counts = (
        find_arrivals(activity)
        .groupBy("user_id")
        .agg(F.count("*").alias("travel_count"))
    )
    subscription_counts = channels.groupBy("user_id").agg(
        F.count("*").alias("channels")
    )
    return (
        activity.groupBy("user_id")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct(day_of("ts")).alias("active_days"),
        )
        .join(travel_counts, "user_id")
        .join(subscription_counts, "user_id", "left")
        .fillna({"channels": 0})
    )


def segment_users(counts: DataFrame, k: int = 6, seed: int = 0) -> DataFrame:
    """Add a `segment` from 0 (least engaged) to `k` - 1, by k-means on standardised log counts.

    Users with identical counts are aggregated into one weighted point. The model with the lowest
    training cost across several restarts is used.
    """
    counts = materialize(counts)
    points = materialize(
        counts.groupBy(*COUNT_COLUMNS).agg(F.count("*").alias("users"))
    )
    first_points = points.select(*COUNT_COLUMNS).orderBy(*COUNT_COLUMNS).take(k + 1)
    if len(first_points) <= k:
        points_array = F.lit([list(point) for point in first_points]).cast(
            "array<array<bigint>>"
        )
        position = F.array_position(points_array, F.array(*COUNT_COLUMNS))
        return counts.withColumn("segment", position.cast("int") - 1)

    log_features = {"logs": array_to_vector(F.array(*map(F.log1p, COUNT_COLUMNS)))}
    scaler = StandardScaler(inputCol="logs", outputCol="features").fit(
        counts.withColumns(log_features)
    )
    points = scaler.transform(points.withColumns(log_features))
    kmeans = KMeans(k=k, weightCol="users", initSteps=3, tol=0.01, maxIter=40)
    candidate_models = (
        kmeans.setSeed(seed * _RESTARTS + n).fit(points) for n in range(_RESTARTS)
    )
    model = min(candidate_models, key=lambda candidate: candidate.summary.trainingCost)

    centres = model.clusterCenters()
    by_engagement = sorted(
        range(len(centres)), key=lambda cluster: centres[cluster].sum()
    )
    segment = (
        F.array_position(F.lit(by_engagement), F.col("prediction")).cast("int") - 1
    )
    segments = model.transform(points).select(*COUNT_COLUMNS, segment.alias("segment"))
    return lookup_join(counts, segments, COUNT_COLUMNS).select(
        "user_id", *COUNT_COLUMNS, "segment"
    )
