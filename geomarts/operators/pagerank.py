"""Weighted PageRank with a proven error bound for every node."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.operators.skew import SkewedKeys
from geomarts.sources.scratch import materialize

_ITERATIONS_PER_PASS = 6


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.008
) -> DataFrame:
    """Compute each `node`'s `score` from materialized (`node`, `neighbour`, `weight`) edges.

    Scores sum to 1, and each has a relative error of at most `tolerance`. A dangling node
    distributes its score uniformly. That scales all scores by the same factor, so the final
    normalization accounts for it and the iterations need no global sums.
    """
    skewed_nodes = SkewedKeys(edges, ["node"])
    out_weights = edges.groupBy("node").agg(F.sum("weight").alias("sent"))
    nodes = materialize(
        edges.selectExpr("explode(array(node, neighbour)) AS node").distinct()
    )
    # A zero-weight self-loop keeps nodes with no incoming edges from dropping out of an iteration.
    transitions = materialize(
        skewed_nodes.join(edges, out_weights)
        .selectExpr("node", "neighbour", f"{damping}D * weight / sent AS share")
        .unionByName(nodes.selectExpr("node", "node AS neighbour", "0D AS share"))
    )

    # `gain` is what the last iteration added to `total`. Each node's remaining relative error is
    # bounded both by the maximum gain and by `horizon` times the maximum relative gain: after that
    # many iterations, the residual mass summed over all nodes is negligible.
    horizon = math.log(nodes.count() + 1, 1 / damping) + 1 / (1 - damping) ** 2
    error_bound = F.expr(f"least(max(gain), {horizon}D * max(gain / total))")
    updates = F.expr("1 + sum(share * total) AS total"), F.expr(
        "sum(share * gain) AS gain"
    )
    ranks = nodes.selectExpr("node", "1D AS total", "1D AS gain")
    while (ranks.agg(error_bound).first()[0] or 0.0) > tolerance:
        for _ in range(_ITERATIONS_PER_PASS):
            ranks = (
                skewed_nodes.join(transitions, ranks)
                .groupBy(F.col("neighbour").alias("node"))
                .agg(*updates)
            )
        ranks = materialize(ranks)
    score = F.col("total") / ranks.agg(F.sum("total")).scalar()
    return ranks.select("node", score.alias("score"))
