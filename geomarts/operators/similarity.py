"""Set similarity join: pairs of members whose item sets have a high Jaccard similarity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.operators.ordered import SlicedWindow
from geomarts.operators.overlap import find_shared_items, with_holder_count
from geomarts.operators.skew import lookup_join, many_to_many_join
from geomarts.sources.scratch import materialize


def find_similar_sets(
    memberships: DataFrame, threshold: float, min_items: int
) -> DataFrame:
    """Find member pairs `left` < `right` with `jaccard` >= `threshold`, and their `shared` count.

    Only members with at least `min_items` items are considered, and no pair is missed. Candidates
    come from prefix filtering: with items sorted by ascending frequency, the first item that two
    similar sets share must leave both with enough items (`rest`) to reach the threshold. Sets are
    therefore joined only on their rarest items, then verified exactly. They are never collected
    into arrays, so they can be of any size.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")

    def min_overlap(left_size: Column, right_size: Column) -> Column:
        return threshold / (1 + threshold) * (left_size + right_size) - 1e-9

    size = F.col("size")
    smaller_size = F.col("smaller_size")
    remaining = F.col("rest")
    member_items = memberships.select(*memberships.columns[:2]).toDF("member", "item")
    sizes = member_items.groupBy("member").agg(F.count("*").alias("size"))
    member_items = materialize(
        lookup_join(member_items, sizes.filter(size >= min_items), ["member"])
    )

    frequency_window = SlicedWindow(["member"], [F.desc("holders"), "item"])
    prefixes = materialize(
        frequency_window.row_number(
            with_holder_count(member_items).filter("holders > 1"), "rest"
        )
        .filter(
            remaining
            >= min_overlap(size, F.greatest(threshold * size, F.lit(min_items)))
        )
        .select("item", "member", "size", "rest")
    )
    smaller_prefixes = prefixes.filter(remaining >= min_overlap(size, size)).toDF(
        "item", "smaller", "smaller_size", "smaller_rest"
    )
    candidates = materialize(
        many_to_many_join(prefixes, smaller_prefixes, ["item"])
        .filter("smaller_size < size OR smaller_size = size AND smaller < member")
        .filter(F.least(remaining, "smaller_rest") >= min_overlap(size, smaller_size))
        .selectExpr(
            "least(member, smaller) AS left", "greatest(member, smaller) AS right"
        )
        .distinct()
    )
    return (
        find_shared_items(candidates, member_items.select("member", "item"))
        .groupBy("left", "right", F.expr("left_items + right_items AS sizes"))
        .agg(F.count("*").alias("shared"))
        .selectExpr("left", "right", "shared", "shared / (sizes - shared) AS jaccard")
        .filter(F.col("jaccard") >= threshold)
    )
