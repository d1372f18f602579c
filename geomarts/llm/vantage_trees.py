"""Find all pairs of 64-bit fingerprints within a Hamming distance using vantage-point trees.

Each node partitions fingerprints by their distance to its vantage point. By the triangle
inequality, that distance differs by at most the search radius for any pair within the radius.
Points just outside the boundary are therefore replicated to the inner side, and one branch is
pruned for all others. The top levels of a tree route fingerprints to shards, which overlap along
the boundaries; each task builds the remaining subtree for its shard.

Random fingerprints concentrate near any boundary, so a single tree over all bits would replicate
them heavily. Two trees are used instead, each covering half of the bits with half the radius. A
matching pair is within that radius in at least one half, so no pair is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.llm.batches import map_rows
from geomarts.llm.hashing import mix64
from geomarts.operators.skew import repartition_fixed

# Maximum number of fingerprints sampled to build the partition trees. The sample affects only how
# work is distributed, never the result.
MOST_SAMPLED = 200_000
LEAST_SHARD, MOST_SHARD = 1_000, 2_000_000

_SAMPLES_PER_SHARD = 32
_LEAF_SIZE = 256
_VANTAGE_TRIALS = 4

_ALL_BITS = (1 << 64) - 1
_HALF_MASKS = (_ALL_BITS >> 32, _ALL_BITS >> 32 << 32)


@dataclass(frozen=True)
class Boundary:
    """A Hamming ball around `vantage` on the bits of `mask`, for finding pairs within `radius`."""

    mask: int
    radius: int
    vantage: int
    threshold: int

    def sides(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks for the inner and outer sides. Pairs within `radius` share a side."""
        distances = np.bitwise_count((points ^ self.vantage) & self.mask)
        return distances <= self.threshold + self.radius, distances > self.threshold


def find_best_boundary(points: np.ndarray, mask: int, radius: int) -> Boundary | None:
    """Return the sampled boundary that leaves the fewest pairs, or None if none prunes over 10%."""
    best_boundary = None
    min_pairs = 0.9 * len(points) ** 2
    for vantage in points[:: ceil(len(points) / _VANTAGE_TRIALS)].tolist():
        distances = np.bitwise_count((points ^ vantage) & mask)
        cumulative_counts = np.cumsum(np.bincount(distances, minlength=65 + radius))
        pair_counts = (
            cumulative_counts[radius:] ** 2
            + (len(points) - cumulative_counts[:65]) ** 2
        )
        if pair_counts.min() < min_pairs:
            best_boundary = Boundary(mask, radius, vantage, int(pair_counts.argmin()))
            min_pairs = pair_counts.min()
    return best_boundary


@dataclass(frozen=True)
class _ShardedLeaf:
    """A partition tree leaf. If too large for one task, it has a shard per pair of hash buckets."""

    parts: int
    numbers: list[int]

    def route(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        buckets = mix64(points) % self.parts
        for shard_id, (left, right) in zip(
            self.numbers, combinations(range(self.parts), 2)
        ):
            yield shard_id, points[(buckets == left) | (buckets == right)]


@dataclass(frozen=True)
class _Branch:
    boundary: Boundary
    children: list["_Branch | _Shards"]

    def route(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        for child, side in zip(self.children, self.boundary.sides(points)):
            if side.any():
                yield from child.route(points[side])


def _build_partition_trees(
    fingerprints: DataFrame, radius: int
) -> list[_Branch | _ShardedLeaf]:
    """Build a partition tree for each 32-bit half. A shard id modulo 2 identifies its half."""
    row_count = max(fingerprints.count(), 1)
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    shard_size = min(max(row_count // num_partitions, LEAST_SHARD), MOST_SHARD)
    sample_rate = min(_SAMPLES_PER_SHARD / shard_size, MOST_SAMPLED / row_count, 1.0)
    sample_df = fingerprints.filter(
        F.pmod(F.xxhash64("fingerprint"), 1 << 40) < sample_rate * (1 << 40)
    )
    sample = np.sort(_fingerprints_as_uint64(sample_df.limit(MOST_SAMPLED).toArrow()))

    def build_subtree(
        points: np.ndarray, mask: int, shard_ids: Iterator[int]
    ) -> _Branch | _ShardedLeaf:
        if len(points) > _SAMPLES_PER_SHARD and (
            boundary := find_best_boundary(points, mask, radius)
        ):
            sides = boundary.sides(points)
            return _Branch(
                boundary,
                [build_subtree(points[side], mask, shard_ids) for side in sides],
            )
        num_buckets = max(ceil(2 * len(points) / sample_rate / MOST_SHARD), 2)
        return _ShardedLeaf(
            num_buckets, [next(shard_ids) for _ in combinations(range(num_buckets), 2)]
        )

    return [
        build_subtree(sample, mask, count(half, len(_HALF_MASKS)))
        for half, mask in enumerate(_HALF_MASKS)
    ]


def _fingerprints_as_uint64(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["fingerprint"].to_numpy().astype(np.uint64)


def find_close_pairs(
    points: np.ndarray, max_distance: int, mask: int = _ALL_BITS
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index arrays of pairs within `max_distance`.

    Every such pair is found if it is also within the proportional distance on the bits of `mask`.
    """
    radius_by_mask = {
        mask: max_distance * mask.bit_count() // 64,
        _ALL_BITS: max_distance,
    }
    stack = [np.arange(len(points))]
    while stack:
        node = stack.pop()
        node_points = points[node]
        boundaries = (
            find_best_boundary(node_points, *mask_and_radius)
            for mask_and_radius in radius_by_mask.items()
            if len(node) > _LEAF_SIZE
        )
        if boundary := next(filter(None, boundaries), None):
            stack += [node[side] for side in boundary.sides(node_points)]
            continue
        chunk_size = ceil(_LEAF_SIZE**2 / max(len(node), 1))
        for start in range(0, len(node), chunk_size):
            distances = np.bitwise_count(
                node_points[start : start + chunk_size, None] ^ node_points[start:]
            )
            left, right = np.nonzero(distances <= max_distance)
            yield node[start + left[left < right]], node[start + right[left < right]]


def _find_local_roots(
    size: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Map each index to the smallest index in its connected component, using union-find."""
    parents = np.arange(size)

    def find_roots(nodes: np.ndarray) -> np.ndarray:
        while (parents[nodes] != nodes).any():
            parents[nodes] = parents[parents[nodes]]
            nodes = parents[nodes]
        return nodes

    for left, right in pairs:
        while len(left):
            left, right = find_roots(left), find_roots(right)
            left, right = left[left != right], right[left != right]
            np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
    return find_roots(np.arange(size))


def find_spanning_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges between distinct `fingerprint`s that span each near-duplicate cluster.

    The edges form the same connected components as the full set of pairs within `max_distance`.
    Each shard finds all its pairs but emits at most one edge per fingerprint, so its output for a
    dense cluster is bounded by the cluster size.
    """
    fingerprints = fingerprints.select("fingerprint")
    sc = fingerprints.sparkSession.sparkContext
    trees = sc.broadcast(
        _build_partition_trees(fingerprints, max_distance // len(_HALF_MASKS))
    )

    def assign_shards(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        assignments = (
            assignment
            for tree in trees.value
            for assignment in tree.route(_fingerprints_as_uint64(rows))
        )
        shard_ids, points = zip(*assignments)
        return np.repeat(shard_ids, list(map(len, points))), np.concatenate(
            points
        ).astype(np.int64)

    def build_edges(shard: pa.Table) -> pa.Table:
        points = np.sort(_fingerprints_as_uint64(shard))
        mask = _HALF_MASKS[shard["shard"][0].as_py() % len(_HALF_MASKS)]
        roots = points[
            _find_local_roots(len(points), find_close_pairs(points, max_distance, mask))
        ]
        is_non_root = points != roots
        return pa.table(
            {
                "one": points[is_non_root].view(np.int64),
                "other": roots[is_non_root].view(np.int64),
            }
        )

    sharded = map_rows(fingerprints, assign_shards, "shard long, fingerprint long")
    return (
        repartition_fixed(sharded, "shard")
        .groupBy("shard")
        .applyInArrow(build_edges, "one long, other long")
    )
