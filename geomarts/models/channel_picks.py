"""Channel recommendations by item-to-item collaborative filtering.

A candidate's score is its highest similarity to any channel the user subscribes to. For a user with
n subscriptions, each of the top k new channels is therefore in the first k + n entries of some
subscribed channel's related list. Lists are paginated and read only that far, with exact results.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.operators.ordered import SlicedWindow
from geomarts.operators.overlap import find_pairs_sharing_multiple_items
from geomarts.operators.ranking import top_per_group
from geomarts.operators.skew import lookup_pair_attributes, lookup_join
from geomarts.sources.scratch import materialize

# Pseudo-count added to a channel's subscriber count to discount the shares of small channels.
_PRIOR_SUBSCRIBERS = 5

_PAGE_SIZE = 16


def related_channels(channels: DataFrame, channel_sizes: DataFrame) -> DataFrame:
    """Pair each channel with every `pick` followed by several of its subscribers.

    `share` is the smoothed fraction of the channel's subscribers who also follow the `pick`.
    """
    pairs = materialize(
        find_pairs_sharing_multiple_items(channels.select("channel_id", "user_id"))
    )
    return (
        lookup_pair_attributes(pairs, channel_sizes, ["left", "right"])
        .selectExpr(
            "stack(2, left, right, left_size, right, left, right_size) AS (channel_id, pick, size)",
            "common",
        )
        .selectExpr(
            "channel_id", "pick", f"common / (size + {_PRIOR_SUBSCRIBERS}) AS share"
        )
    )


def _paginate(df: DataFrame, window: SlicedWindow) -> DataFrame:
    ranked = window.row_number(df, "place")
    return materialize(
        ranked.withColumn("page", F.expr(f"(place - 1) DIV {_PAGE_SIZE}"))
    )


def _explode_pages(df: DataFrame, max_rank: str) -> DataFrame:
    return df.withColumn(
        "page", F.expr(f"explode(sequence(0, ({max_rank} - 1) DIV {_PAGE_SIZE}))")
    )


def recommend_channels(channels: DataFrame, k: int = 10) -> DataFrame:
    """Recommend `k` new channels per subscriber: related ones first, then popular ones."""
    channel_sizes = materialize(
        channels.groupBy("channel_id").agg(F.count("*").alias("size"))
    )
    depths = materialize(
        channels.groupBy("user_id").agg((F.count("*") + k).alias("depth"))
    )
    popular_pages = _paginate(
        channel_sizes.toDF("pick", "size"), SlicedWindow([], [F.desc("size"), "pick"])
    )
    related_pages = _paginate(
        related_channels(channels, channel_sizes),
        SlicedWindow(["channel_id"], [F.desc("share"), "pick"]),
    )

    related_counts = related_pages.groupBy("channel_id").agg(
        F.max("place").alias("length")
    )
    subscriptions = lookup_join(
        lookup_join(channels, depths, ["user_id"]), related_counts, ["channel_id"]
    )
    related = lookup_join(
        _explode_pages(subscriptions, "least(depth, length)"),
        related_pages,
        ["channel_id", "page"],
    )
    popular = lookup_join(_explode_pages(depths, "depth"), popular_pages, ["page"])
    candidates = (
        related.select("user_id", "pick", "share")
        .unionByName(
            popular.select("user_id", "pick", "place"), allowMissingColumns=True
        )
        .groupBy("user_id", F.col("pick").alias("channel_id"))
        .agg(F.coalesce(F.max("share"), -F.min("place")).alias("score"))
        .join(channels, ["user_id", "channel_id"], "left_anti")
    )
    ranked = top_per_group(candidates, ["user_id"], [F.desc("score"), "channel_id"], k)
    return ranked.select("user_id", "rank", "channel_id")
