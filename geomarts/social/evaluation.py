"""Top friend suggestions per user, and evaluation reports for the suggestion rules.

`suggestions` come from `marts.suggestions.friend_suggestions`; `users` has each user's `act_city`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.marts.suggestions import PAIR_COLUMNS, contacted_pairs, user_channels
from geomarts.operators.hops import with_hops
from geomarts.operators.overlap import find_shared_items
from geomarts.operators.pair_counts import count_sharing_pairs
from geomarts.operators.ranking import top_per_group
from geomarts.operators.skew import lookup_pair_attributes, lookup_join
from geomarts.social.contacts import build_friend_edges
from geomarts.sources.scratch import materialize

SWEEP_RADII_M = (250, 500, 1000, 2000)


def _select_user_zones(users: DataFrame) -> DataFrame:
    return users.select("user_id", F.col("act_city").alias("zone_id"))


def _count_by_zone(df: DataFrame, count_column: str) -> DataFrame:
    return df.groupBy("zone_id").agg(F.count("*").alias(count_column))


def _filter_same_zone_pairs(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """Keep pairs whose users are in the same city, and add that city as `zone_id`."""
    zoned_pairs = lookup_pair_attributes(
        materialize(pairs), _select_user_zones(users), PAIR_COLUMNS
    )
    same_zone_pairs = zoned_pairs.filter("left_zone_id = right_zone_id")
    return materialize(
        same_zone_pairs.select(*PAIR_COLUMNS, F.col("left_zone_id").alias("zone_id"))
    )


def _join_zone_counts(users: DataFrame, *count_dfs: DataFrame) -> DataFrame:
    """Count users per city and left-join the other counts, filling missing values with 0."""
    report = _count_by_zone(_select_user_zones(users), "users")
    for count_df in count_dfs:
        report = report.join(count_df, "zone_id", "left")
    return report.fillna(0)


def top_suggestions(suggestions: DataFrame, k: int = 5) -> DataFrame:
    """Return each user's top `k` candidates, ranked by most shared channels, then by distance."""
    candidates = suggestions.selectExpr(
        "stack(2, user_left, user_right, user_right, user_left) AS (user_id, candidate_id)",
        "shared_channels",
        "km",
    )
    order_by = [F.desc("shared_channels"), "km", "candidate_id"]
    ranked = top_per_group(candidates, ["user_id"], order_by, k)
    return ranked.select("user_id", "rank", "candidate_id", "shared_channels", "km")


def compute_suggestion_funnel(
    events_city: DataFrame, users: DataFrame, suggestions: DataFrame
) -> DataFrame:
    """Count the pairs per city left after each rule: shared channel, no prior messages, nearby.

    The first two stages are quadratic in a city's users, so their pairs are counted without being
    enumerated. Only pairs that have messaged are enumerated, and their count is subtracted.
    """
    memberships = materialize(
        lookup_join(
            user_channels(events_city), _select_user_zones(users), ["user_id"]
        ).selectExpr("user_id AS member", "channel_id AS item", "zone_id AS group")
    )
    contacts = _filter_same_zone_pairs(contacted_pairs(events_city), users)
    shared_channel_contacts = (
        find_shared_items(contacts, memberships.drop("group"))
        .select(*PAIR_COLUMNS, "zone_id")
        .distinct()
    )
    return _join_zone_counts(
        users,
        count_sharing_pairs(memberships).toDF("zone_id", "channel_pairs"),
        _count_by_zone(shared_channel_contacts, "contacted_pairs"),
        _count_by_zone(suggestions, "suggestions"),
    ).selectExpr(
        "zone_id",
        "users",
        "channel_pairs",
        "channel_pairs - contacted_pairs AS uncontacted_pairs",
        "suggestions",
    )


def compute_radius_sweep(
    suggestions: DataFrame, users: DataFrame, radii_m: Sequence[int] = SWEEP_RADII_M
) -> DataFrame:
    """Count suggestions and covered users per city and radius, from one search at the max radius."""
    radius = F.explode(F.lit(list(radii_m)))
    counts_by_radius = (
        suggestions.withColumn("radius_m", radius)
        .filter(F.col("km") <= F.col("radius_m") / 1000)
        .select(
            "zone_id", "radius_m", F.explode(F.array(*PAIR_COLUMNS)).alias("user_id")
        )
        .groupBy("zone_id", "radius_m")
        .agg(
            F.expr("count(*) DIV 2 AS suggestions"),
            F.count_distinct("user_id").alias("users"),
        )
    )
    return (
        _count_by_zone(_select_user_zones(users), "city_users")
        .withColumn("radius_m", radius)
        .join(counts_by_radius, ["zone_id", "radius_m"], "left")
        .fillna(0)
        .selectExpr(
            "zone_id",
            "radius_m",
            "suggestions",
            "users",
            "users / city_users AS coverage",
        )
    )


def backtest(
    suggestions: DataFrame,
    users: DataFrame,
    events: DataFrame,
    holdout_events: DataFrame,
) -> DataFrame:
    """Compute hit rate and recall per city against pairs that first message in `holdout_events`."""
    new_pairs = contacted_pairs(holdout_events).join(
        contacted_pairs(events), PAIR_COLUMNS, "left_anti"
    )
    new_contacts = _filter_same_zone_pairs(new_pairs, users)
    hit_counts = (
        suggestions.join(
            new_contacts.select(*PAIR_COLUMNS, F.lit(True).alias("hit")),
            PAIR_COLUMNS,
            "left",
        )
        .groupBy("zone_id")
        .agg(F.count("*").alias("suggestions"), F.count("hit").alias("hits"))
    )
    return _join_zone_counts(
        users, hit_counts, _count_by_zone(new_contacts, "new_contacts")
    ).select(
        "zone_id",
        "suggestions",
        "new_contacts",
        "hits",
        F.try_divide("hits", "suggestions").alias("hit_rate"),
        F.try_divide("hits", "new_contacts").alias("recall"),
    )


def compute_suggestion_hops(
    suggestions: DataFrame, events: DataFrame, max_hops: int = 4
) -> DataFrame:
    """Compute each suggested pair's hop count in the friendship graph; null beyond `max_hops`."""
    pairs = materialize(suggestions.select(*PAIR_COLUMNS, "zone_id"))
    return with_hops(
        pairs, PAIR_COLUMNS, materialize(build_friend_edges(events)), max_hops
    )
