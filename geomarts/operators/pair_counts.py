"""Exact counts of member pairs that share an item, without enumerating the pairs.

Summing n * (n - 1) / 2 over the items counts a pair once per shared item. To count it only at its
last shared item, the pairs that also share a later item are subtracted. That is the same problem
restricted to one item's members and the suffixes of their item lists, so it is solved recursively
with alternating signs (inclusion-exclusion). Identical lists are grouped, and once few distinct
lists remain they are compared directly. Lists are sorted by ascending item frequency, so the most
frequent items have empty suffixes and cost one multiplication.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.operators.overlap import with_holder_count
from geomarts.operators.skew import SkewedKeys, lookup_join, many_to_many_join
from geomarts.sources.scratch import materialize

# Members with more shared items than this are processed as rows, never collected into arrays.
LONGEST_LIST = 64

# Maximum number of distinct lists in a branch for direct comparison. The limit quadruples at each
# depth, which ends the recursion even when many members share many items.
FEW_LISTS = 64

_BRANCH_KEYS = ["group", "common"]


def count_sharing_pairs(memberships: DataFrame) -> DataFrame:
    """Count the member `pairs` that share at least one item, for each `group` that has any.

    `memberships` has distinct (`group`, `member`, `item`) rows; each member belongs to one group.
    """
    shared_items = materialize(
        with_holder_count(memberships, "group").filter(F.col("holders") > 1)
    )
    length_flags = shared_items.groupBy("member").agg(
        (F.count("*") > LONGEST_LIST).alias("is_long")
    )
    shared_items = materialize(lookup_join(shared_items, length_flags, ["member"]))

    item_lists = (
        shared_items.filter(~F.col("is_long"))
        .groupBy("group", "member")
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "item")))["item"].alias(
                "rest"
            )
        )
        .selectExpr("group", "slice(rest, 1, 0) AS common", "rest", "1L AS members")
    )
    terms = [_count_long_list_pairs(shared_items)]
    sign = 1
    max_lists = FEW_LISTS
    while True:
        branches = materialize(_expand_branches(item_lists))
        terms.append(
            branches.groupBy(*_BRANCH_KEYS)
            .agg(F.sum("members").alias("members"))
            .selectExpr("group", f"{sign} * (members * (members - 1) DIV 2) AS pairs")
        )
        pending = branches.filter(F.size("rest") > 0)
        large_branches = materialize(
            pending.groupBy(*_BRANCH_KEYS).count().filter(F.col("count") > max_lists)
        )
        skewed_keys = SkewedKeys(pending, _BRANCH_KEYS)
        terms.append(
            _count_overlapping_pairs(
                skewed_keys.join(pending, large_branches, "left_anti"), -sign
            )
        )
        if large_branches.isEmpty():
            break
        item_lists = skewed_keys.join(pending, large_branches, "left_semi")
        sign = -sign
        max_lists = 4 * max_lists
    return (
        reduce(DataFrame.union, terms)
        .groupBy("group")
        .agg(F.sum("pairs").alias("pairs"))
    )


def _expand_branches(item_lists: DataFrame) -> DataFrame:
    """Explode each list into one branch per item, keeping the suffix after that item as `rest`."""
    return (
        item_lists.select("*", F.posexplode("rest").alias("place", "item"))
        .groupBy(
            "group",
            F.expr("array_append(common, item) AS common"),
            F.expr("slice(rest, place + 2, size(rest)) AS rest"),
        )
        .agg(F.sum("members").alias("members"))
    )


def _count_overlapping_pairs(item_lists: DataFrame, sign: int) -> DataFrame:
    """Return signed counts of the member pairs whose suffixes overlap within a small branch."""
    other_lists = item_lists.selectExpr(
        *_BRANCH_KEYS, "rest AS other_rest", "members AS others"
    )
    pair_count_sql = (
        "IF(rest = other_rest, members * (members - 1) DIV 2, members * others)"
    )
    return (
        item_lists.join(other_lists, _BRANCH_KEYS)
        .filter("rest <= other_rest AND arrays_overlap(rest, other_rest)")
        .selectExpr("group", f"{sign} * {pair_count_sql} AS pairs")
    )


def _count_long_list_pairs(shared_items: DataFrame) -> DataFrame:
    """Count the pairs in which at least one member has a long item list.

    Partners that share such a member's most frequent item are counted in aggregate, and only the
    others are enumerated. A pair of two long-list members is found twice, so all counts are
    accumulated in half pairs (`halves`).
    """
    weighted = shared_items.selectExpr(
        "group", "item", "member AS partner", "IF(is_long, 1, 2) AS halves"
    )
    long_list_items = shared_items.filter("is_long")
    top_item = F.max(F.struct("holders", "item"))["item"].alias("largest")
    top_items = materialize(long_list_items.groupBy("group", "member").agg(top_item))

    item_weights = weighted.groupBy("group", F.col("item").alias("largest")).agg(
        F.sum("halves").alias("all")
    )
    top_counts = lookup_join(top_items, item_weights, ["group", "largest"]).selectExpr(
        "group", "all - 1 AS halves"
    )

    other_items = lookup_join(long_list_items, top_items, ["group", "member"]).filter(
        "item <> largest"
    )
    matches = many_to_many_join(weighted, other_items, ["group", "item"])
    partners = materialize(
        matches.select("group", "member", "largest", "partner", "halves").distinct()
    )
    partner_items = weighted.selectExpr("partner", "item AS largest")
    other_partners = lookup_join(
        partners, partner_items, ["partner", "largest"], "left_anti"
    )
    combined = top_counts.union(other_partners.select("group", "halves"))
    return combined.groupBy("group").agg(F.expr("sum(halves) DIV 2 AS pairs"))
