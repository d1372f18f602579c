"""Connected components and community detection by iterative graph contraction.

A graph is an edge list, `links`, with `node` and `neighbour` columns and one row per direction of
each edge. Each iteration materializes the contracted graph, which truncates lineage and keeps
later iterations cheap.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.operators.skew import SkewedKeys, lookup_join
from geomarts.sources.scratch import materialize

_HOPS_PER_PASS = 3

# Stop merging communities once an iteration's relative modularity gain is at or below this value.
_MIN_IMPROVEMENT = 0.01


def both_directions(edges: DataFrame, one: str, other: str, *kept: str) -> DataFrame:
    """Expand each undirected edge into two directed links, preserving the `kept` columns."""
    forward, reverse = (
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
        for src, dst in ((one, other), (other, one))
    )
    return edges.select(F.inline(F.array(forward, reverse)), *kept)


def _merge(links: DataFrame, skewed_keys: SkewedKeys, groups: DataFrame) -> DataFrame:
    """Contract the graph by replacing each node with its `group` and summing edge weights."""
    relabel_and_reverse = ["neighbour AS node", "group AS neighbour", "weight"]
    partly_relabelled = skewed_keys.join(links, groups).selectExpr(*relabel_and_reverse)
    relabelled = skewed_keys.join(partly_relabelled, groups).selectExpr(
        *relabel_and_reverse
    )
    return relabelled.groupBy("node", "neighbour").agg(F.sum("weight").alias("weight"))


def _resolve_final_groups(mappings: list[DataFrame]) -> DataFrame:
    """Resolve each node's final `group`, labelled by its minimum node ID, and the group `size`."""
    members = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        joined = lookup_join(mapping, members.toDF("group", "later"), ["group"], "left")
        members = joined.select("node", F.coalesce("later", "group").alias("group"))
    members = materialize(members)
    labels = members.groupBy("group").agg(
        F.min("node").alias("name"), F.count("*").alias("size")
    )
    return lookup_join(members, labels, ["group"]).selectExpr(
        "node", "name AS group", "size"
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Return each linked `node` with its component's minimum node ID (`group`) and `size`.

    Uses randomised contraction: each node is assigned to the node with the lowest hash within a few
    hops. This removes a constant fraction of nodes, so the iteration count is logarithmic even for
    long chains (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    links = materialize(links.withColumn("weight", F.lit(1)))
    mappings = []
    while not mappings or not links.isEmpty():
        skewed_keys = SkewedKeys(links, ["node"])
        # For a fixed seed, this hash is collision-free on numeric IDs.
        min_hash_group = F.expr(
            f"min_by(group, xxhash64({len(mappings)}, group)) AS group"
        )
        candidates = links.selectExpr(
            "node", "explode(array(node, neighbour)) AS group"
        )
        for _ in range(_HOPS_PER_PASS - 1):
            labelled_links = skewed_keys.join(
                links, candidates.groupBy("node").agg(min_hash_group)
            )
            candidates = labelled_links.selectExpr(
                "explode(array(node, neighbour)) AS node", "group"
            )
        mappings.append(materialize(candidates.groupBy("node").agg(min_hash_group)))
        links = materialize(
            _merge(links, skewed_keys, mappings[-1]).filter("node <> neighbour")
        )
    return _resolve_final_groups(mappings)


def _find_best_neighbours(links: DataFrame, skewed_keys: SkewedKeys) -> DataFrame:
    """Return each node's weighted degree (`volume`), self-loop weight (`inner`) and best neighbour.

    The best neighbour (`favourite`) has the highest edge weight relative to its own volume.
    """
    volumes = links.groupBy("node").agg(F.sum("weight").alias("volume"))
    edge_hash = "xxhash64(least(node, neighbour), greatest(node, neighbour))"
    candidate = (
        f"struct(weight / volume AS attraction, {edge_hash} AS lot, node, volume)"
    )
    return (
        skewed_keys.join(links, volumes)
        .groupBy("neighbour")
        .agg(
            F.expr("sum(weight) AS volume"),
            F.expr("sum(IF(node = neighbour, weight, 0)) AS inner"),
            F.expr(f"max(IF(node <> neighbour, {candidate}, NULL)) AS favourite"),
        )
        .withColumnRenamed("neighbour", "node")
    )


def _select_merges(best_neighbours: DataFrame, total_weight: int) -> DataFrame:
    """Assign each node to its best neighbour's group if that increases modularity.

    The neighbour must have a larger volume (ties are broken by hash) and must not itself be
    proposing a merge.
    """
    improves_modularity = f"favourite.attraction * {total_weight} > volume"
    is_smaller = (
        "volume < favourite.volume"
        " OR volume = favourite.volume AND xxhash64(node) < xxhash64(favourite.node)"
    )
    merge_target = (
        f"IF({improves_modularity} AND ({is_smaller}), favourite.node, node) AS wish"
    )
    proposals = best_neighbours.selectExpr("node", merge_target)
    valid_targets = proposals.filter("wish = node").selectExpr("wish", "node AS group")
    assignments = lookup_join(proposals, valid_targets, ["wish"], "left")
    return assignments.select("node", F.coalesce("group", "node").alias("group"))


def detect_communities(links: DataFrame) -> DataFrame:
    """Return each linked `node` with its community's minimum node ID (`group`) and `size`.

    Communities are merged along edges wherever that increases modularity. All ties are broken
    by hash, so the result is deterministic.
    """
    links = materialize(links.withColumn("weight", F.lit(1)))
    total_weight = max(links.count(), 1)
    modularity = F.expr(
        f"sum(inner / {total_weight} - pow(volume / {total_weight}, 2))"
    )

    mappings = [links.select("node", F.col("node").alias("group")).distinct()]
    score = -1.0
    while True:
        skewed_keys = SkewedKeys(links, ["node"])
        best_neighbours = materialize(_find_best_neighbours(links, skewed_keys))
        previous_score = score
        score = best_neighbours.agg(modularity).first()[0] or 0.0
        if score - previous_score <= _MIN_IMPROVEMENT * abs(score):
            return _resolve_final_groups(
                mappings if score >= previous_score else mappings[:-1]
            )
        mappings.append(materialize(_select_merges(best_neighbours, total_weight)))
        links = materialize(_merge(links, skewed_keys, mappings[-1]))
