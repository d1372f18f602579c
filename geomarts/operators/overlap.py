"""Set overlap between members, without a full self-join on popular items.

`memberships` must be deduplicated and materialized, with the member in the first column and the
item in the second, for example (user, channel), (channel, user) or (user, friend).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.operators.skew import (
    lookup_pair_attributes,
    lookup_join,
    many_to_many_join,
)
from geomarts.sources.scratch import materialize


def find_shared_items(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return one row per input member pair and shared `item`.

    Rows include the members' item counts, `left_items` and `right_items`. Extra membership columns
    appear twice: unchanged for one member, and as `other_<name>` for the other. Only the smaller
    item set is looked up, so a member with a very large set adds no cost.
    """
    left, right = pairs.columns[:2]
    extra_cols = memberships.columns[2:]
    member_items = memberships.toDF("member", "item", *extra_cols)
    item_counts = member_items.groupBy("member").agg(F.count("*").alias("items"))
    oriented_pairs = materialize(
        lookup_pair_attributes(pairs, item_counts, [left, right]).selectExpr(
            "*",
            f"IF(left_items <= right_items, {left}, {right}) AS member",
            f"IF(left_items <= right_items, {right}, {left}) AS other_member",
        )
    )
    other_member_items = memberships.toDF(
        "other_member", "item", *(f"other_{name}" for name in extra_cols)
    )
    probe_items = lookup_join(
        member_items,
        oriented_pairs.select("member").distinct(),
        ["member"],
        "left_semi",
    )
    candidates = many_to_many_join(oriented_pairs, probe_items, ["member"])
    return lookup_join(candidates, other_member_items, ["other_member", "item"]).drop(
        "member", "other_member"
    )


def with_holder_count(memberships: DataFrame, *group_cols: str) -> DataFrame:
    """Add `holders`, the number of members with the row's `item` within `group_cols`."""
    holder_counts = memberships.groupBy(*group_cols, "item").agg(
        F.count("*").alias("holders")
    )
    return lookup_join(memberships, holder_counts, [*group_cols, "item"])


def find_pairs_sharing_multiple_items(
    memberships: DataFrame, weight: Column | None = None
) -> DataFrame:
    """Return all member pairs (`left` < `right`) whose shared item count, `common`, is at least 2.

    `weight` is an expression over an item's `holders`; its sum over the shared items is returned.

    Uses prefix filtering: a qualifying pair must share an item that is neither member's most
    popular. Each member's most popular item is therefore excluded from the self-join, which
    removes a dominant hot key entirely, and is looked up only for the resulting candidate pairs.
    """
    member_items = materialize(
        with_holder_count(
            memberships.select(*memberships.columns[:2]).toDF("member", "item")
        )
        .filter(F.col("holders") > 1)
        .withColumn("weight", F.lit(1.0) if weight is None else weight)
    )
    top_items = member_items.groupBy("member").agg(
        F.max(F.struct("holders", "item")).alias("top")
    )
    prefix_items = materialize(
        lookup_join(member_items, top_items, ["member"]).filter("item <> top.item")
    )

    # Of two different top items, only the lower-ranked can be shared: the other ranks above all
    # of one member's items.
    other_prefix_items = prefix_items.selectExpr(
        "item", "member AS other_member", "top AS other_top"
    )
    candidate_pairs = materialize(
        many_to_many_join(prefix_items, other_prefix_items, ["item"])
        .filter("top < other_top OR top = other_top AND member < other_member")
        .groupBy("member", "other_member", F.col("top.item").alias("item"))
        .agg(F.count("*").alias("common"), F.sum("weight").alias("weight"))
    )
    top_weights = member_items.selectExpr(
        "member AS other_member", "item", "weight AS top_weight"
    )
    return (
        lookup_join(candidate_pairs, top_weights, ["other_member", "item"], "left")
        .selectExpr(
            "least(member, other_member) AS left",
            "greatest(member, other_member) AS right",
            "common + IF(top_weight IS NULL, 0, 1) AS common",
            "weight + coalesce(top_weight, 0) AS weight",
        )
        .filter(F.col("common") >= 2)
    )
