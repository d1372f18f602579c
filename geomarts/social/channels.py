"""Channel audience analysis. `channels` is a materialized `marts.suggestions.user_channels`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.marts.suggestions import PAIR_COLUMNS
from geomarts.operators.overlap import find_pairs_sharing_multiple_items
from geomarts.operators.ranking import top_per_group
from geomarts.operators.similarity import find_similar_sets
from geomarts.operators.skew import lookup_pair_attributes, lookup_join
from geomarts.sources.scratch import materialize


def top_channels_per_city(
    channels: DataFrame, users: DataFrame, k: int = 10
) -> DataFrame:
    """Return the `k` most subscribed channels per `act_city`; `lift` > 1 means locally popular."""
    user_cities = users.select("user_id", F.col("act_city").alias("city"))
    subscribers = user_cities.join(channels.select("user_id").distinct(), "user_id")
    city_sizes = materialize(
        subscribers.groupBy("city").agg(F.count("*").alias("city_users"))
    )
    subscriber_counts = (
        lookup_join(channels, user_cities, ["user_id"])
        .groupBy("city", "channel_id")
        .agg(F.count("*").alias("subscribers"))
        .withColumn(
            "anywhere", F.sum("subscribers").over(Window.partitionBy("channel_id"))
        )
    )
    city_share = F.col("subscribers") / F.col("city_users")
    global_share = F.col("anywhere") / city_sizes.agg(F.sum("city_users")).scalar()
    lift = (city_share / global_share).alias("lift")
    return (
        top_per_group(
            subscriber_counts, ["city"], [F.desc("subscribers"), "channel_id"], k
        )
        .join(city_sizes, "city")
        .select("city", "rank", "channel_id", "subscribers", lift)
    )


def compute_channel_overlap(channels: DataFrame, k: int = 5) -> DataFrame:
    """Return each channel's top `k` matches by Jaccard similarity, given two or more shared users."""
    pairs = materialize(
        find_pairs_sharing_multiple_items(channels.select("channel_id", "user_id"))
    )
    channel_sizes = channels.groupBy("channel_id").agg(F.count("*").alias("users"))
    candidates = lookup_pair_attributes(
        pairs, channel_sizes, ["left", "right"]
    ).selectExpr(
        "stack(2, left, right, right, left) AS (channel_id, other_channel_id)",
        "common AS common_users",
        "common / (left_users + right_users - common) AS jaccard",
    )
    ranked = top_per_group(
        candidates, ["channel_id"], [F.desc("jaccard"), "other_channel_id"], k
    )
    return ranked.select(
        "channel_id", "rank", "other_channel_id", "common_users", "jaccard"
    )


def similar_subscribers(
    channels: DataFrame, threshold: float = 0.5, min_channels: int = 4
) -> DataFrame:
    """Find user pairs with similar subscriptions by Jaccard similarity, regardless of location."""
    pairs = find_similar_sets(
        channels.select("user_id", "channel_id"), threshold, min_channels
    )
    return pairs.toDF(*PAIR_COLUMNS, "shared_channels", "jaccard")
