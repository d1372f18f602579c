"""Lookalike audiences: users outside a campaign with similar cities, channels and contacts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.audience.cities import city_visits
from geomarts.marts.suggestions import PAIR_COLUMNS, contacted_pairs, user_channels
from geomarts.operators.contraction import both_directions
from geomarts.operators.ordered import SlicedWindow
from geomarts.operators.skew import SkewedKeys, lookup_join
from geomarts.sources.scratch import materialize

TRAIT_KINDS = ("place", "channel", "contact")

# Minimum lift over the network-wide base rate for a trait to enter an audience's profile.
_MIN_LIFT = 2

# Pseudo-count of average users added to each audience to shrink its profile towards the base rates.
_PRIOR_USERS = 20

_TRAIT_COLUMNS = ["kind", "trait"]


def user_traits(events_city: DataFrame) -> DataFrame:
    """Return each user's traits: visited cities, subscribed channels and contact circles."""
    circles = both_directions(contacted_pairs(events_city), *PAIR_COLUMNS).selectExpr(
        "node AS user_id", "explode(array(node, neighbour)) AS circle"
    )
    return (
        city_visits(events_city)
        .selectExpr("user_id", "'place' AS kind", "city AS trait")
        .union(
            user_channels(events_city).selectExpr(
                "user_id", "'channel'", "string(channel_id)"
            )
        )
        .union(circles.selectExpr("user_id", "'contact'", "string(circle)"))
        .distinct()
    )


def _build_audience_profiles(
    traits: DataFrame, audiences: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Return each campaign's overrepresented traits, with their smoothed log lift as `weight`."""
    num_users = max(traits.select("user_id").distinct().count(), 1)
    base_rates = traits.groupBy(*_TRAIT_COLUMNS).agg(
        (F.count("*") / num_users).alias("usual")
    )
    smoothed_share = (
        f"(holders + {_PRIOR_USERS} * usual) / (audience_size + {_PRIOR_USERS})"
    )
    trait_counts = (
        lookup_join(traits, audiences, ["user_id"])
        .groupBy("campaign_id", *_TRAIT_COLUMNS)
        .agg(F.count("*").alias("holders"))
        .join(base_rates, _TRAIT_COLUMNS)
    )
    weight = f"ln({smoothed_share} / usual) * holders / (holders + 1) AS weight"
    return (
        SkewedKeys(audiences, ["campaign_id"])
        .join(trait_counts, sizes)
        .filter(f"holders / audience_size >= {_MIN_LIFT} * usual")
        .selectExpr("campaign_id", "audience_size", *_TRAIT_COLUMNS, weight)
    )


def lookalike_audiences(
    traits: DataFrame, audiences: DataFrame, growth: float = 1.0
) -> DataFrame:
    """Extend each audience by `growth` times its size with the users who match its profile best.

    A user's `score` is the total weight of their traits in the profile. Subscores by trait kind
    explain the selection. Users with no matching traits are never added.
    """
    traits = materialize(traits)
    audiences = materialize(audiences.select("campaign_id", "user_id"))
    sizes = audiences.groupBy("campaign_id").agg(F.count("*").alias("audience_size"))
    subscores = {
        f"{kind}_score": F.expr(f"round(sum(IF(kind = '{kind}', weight, 0)), 3)")
        for kind in TRAIT_KINDS
    }
    scored = (
        lookup_join(
            traits,
            materialize(_build_audience_profiles(traits, audiences, sizes)),
            _TRAIT_COLUMNS,
        )
        .groupBy("campaign_id", "user_id")
        .agg(
            F.max("audience_size").alias("audience_size"),
            F.round(F.sum("weight"), 3).alias("score"),
            *(subscore.alias(name) for name, subscore in subscores.items()),
        )
        .join(audiences, ["campaign_id", "user_id"], "left_anti")
        .withColumn("lot", F.xxhash64("campaign_id", "user_id"))
    )
    score_window = SlicedWindow(
        ["campaign_id"],
        [F.desc("score"), "lot"],
        F.struct("score", F.shiftright("lot", 60)),
    )
    return (
        score_window.row_number(scored, "rank")
        .filter(F.col("rank") <= F.ceil(growth * F.col("audience_size")))
        .select("campaign_id", "rank", "user_id", "score", *subscores)
    )
