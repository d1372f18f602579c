"""Shortest path lengths between given node pairs, up to a small hop limit.

Two nodes are n hops apart if a neighbour of one is n - 1 hops from the other. The search always
expands the lower-degree endpoint, so a hub is expanded only when its target has at least the same
degree. Pairs that reduce to the same subquery are deduplicated.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.operators.skew import (
    PAIR_ROWS_PER_PART,
    SkewedKeys,
    lookup_pair_attributes,
    lookup_join,
)
from geomarts.sources.scratch import materialize

_QUERY_COLUMNS = ["node", "goal"]


def _orient_by_degree(
    one: str, one_degree: str, other: str, other_degree: str
) -> Column:
    """Build a query struct with the lower-degree endpoint as `node` and the other as `goal`."""
    has_lower_degree = F.array(one_degree, one) < F.array(other_degree, other)
    forward, reverse = (
        F.expr(f"struct({src} AS node, {dst} AS goal, {dst_degree} AS goal_degree)")
        for src, dst, dst_degree in (
            (one, other, other_degree),
            (other, one, one_degree),
        )
    )
    return F.when(has_lower_degree, forward).otherwise(reverse).alias("question")


def _filter_by_walk_length(
    queries: DataFrame, length: int, links: DataFrame, skewed_keys: SkewedKeys
) -> DataFrame:
    """Filter materialized `queries` to the distinct pairs connected by a walk of `length` edges."""
    queries = queries.select(*_QUERY_COLUMNS, "goal_degree").distinct()
    if length == 1:
        return queries.join(
            links.selectExpr("node", "neighbour AS goal"), _QUERY_COLUMNS, "left_semi"
        )
    next_query = _orient_by_degree(
        "neighbour", "neighbour_degree", "goal", "goal_degree"
    )
    subqueries = materialize(
        skewed_keys.pair(links, queries)
        .select(F.struct(*_QUERY_COLUMNS).alias("asked"), next_query)
        .select("asked", "question.*")
    )
    reachable = materialize(
        _filter_by_walk_length(subqueries, length - 1, links, skewed_keys)
    )
    return (
        lookup_join(subqueries, reachable, _QUERY_COLUMNS, "left_semi")
        .select("asked.*")
        .distinct()
    )


def with_hops(
    pairs: DataFrame, endpoint_cols: Sequence[str], links: DataFrame, max_hops: int
) -> DataFrame:
    """Add `hops`, the shortest path length between distinct endpoints, or null above `max_hops`.

    Lengths are checked in increasing order, and resolved pairs are excluded from longer searches.
    """
    degrees = materialize(links.groupBy("node").agg(F.count("*").alias("degree")))
    links = materialize(
        lookup_join(links, degrees, ["node"]).selectExpr(
            "neighbour AS node", "node AS neighbour", "degree AS neighbour_degree"
        )
    )
    skewed_keys = SkewedKeys(links, ["node"], PAIR_ROWS_PER_PART)
    query = _orient_by_degree(
        endpoint_cols[0], "left_degree", endpoint_cols[1], "right_degree"
    )
    queries = lookup_pair_attributes(
        pairs.select(*endpoint_cols).distinct(), degrees, endpoint_cols
    ).select(*endpoint_cols, query)

    unresolved = materialize(queries.select(*endpoint_cols, "question.*"))
    resolved = []
    for hops in range(1, max_hops + 1):
        reachable = _filter_by_walk_length(unresolved, hops, links, skewed_keys).select(
            *_QUERY_COLUMNS, F.lit(hops).alias("hops")
        )
        checked = materialize(unresolved.join(reachable, _QUERY_COLUMNS, "left"))
        resolved.append(checked.dropna(subset="hops").select(*endpoint_cols, "hops"))
        unresolved = checked.filter(F.isnull("hops")).drop("hops")
    return pairs.join(reduce(DataFrame.union, resolved), list(endpoint_cols), "left")
