"""Distributed union-find using only DataFrame operations.

A forest is a DataFrame of `node` and `root`, with one row per non-root node. The root is the
smallest node in its set.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.operators.skew import size_aware_join
from geomarts.sources.scratch import materialize

# The forest is joined repeatedly, so broadcast it up to this many nodes to avoid shuffles.
MOST_BROADCAST_NODES = 250_000


def find_roots(
    rows: DataFrame, node_col: str, forest: DataFrame, output_col: str | None = None
) -> DataFrame:
    """Look up each node's root and write it to `output_col`, or overwrite `node_col` by default."""
    joined = size_aware_join(
        rows, forest.toDF(node_col, "_root"), [node_col], "left", MOST_BROADCAST_NODES
    )
    return joined.withColumn(
        output_col or node_col, F.coalesce("_root", node_col)
    ).drop("_root")


def _get_unresolved_edges(edges: DataFrame) -> DataFrame:
    src_col, dst_col = edges.columns
    directed_edges = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    return materialize(directed_edges.filter("node <> root").distinct())


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Apply pointer jumping until every node points directly to its root."""
    parents = materialize(parents)
    while True:
        grandparents = materialize(find_roots(parents, "root", parents, "next"))
        if grandparents.filter("next <> root").isEmpty():
            return parents
        parents = grandparents.selectExpr("node", "next AS root")


def union(edges: DataFrame, forest: DataFrame | None = None) -> DataFrame:
    """Merge the sets connected by each edge and return the resulting forest.

    If `forest` is given, edge endpoints must be its roots. Each iteration attaches every root that
    has a smaller neighbour to the smallest one, so the number of sets in a component at least
    halves every two iterations. Each iteration is materialized to truncate lineage.
    """
    edges = _get_unresolved_edges(edges)
    while not edges.isEmpty():
        parents = _compress_paths(
            edges.groupBy("node").agg(F.min("root").alias("root"))
        )
        forest = (
            parents
            if forest is None
            else materialize(parents.unionByName(find_roots(forest, "root", parents)))
        )
        edges = _get_unresolved_edges(
            find_roots(find_roots(edges, "node", parents), "root", parents)
        )
    return edges if forest is None else forest
