"""Approximate nearest neighbour search by inner product, using shifted Hilbert curves.

Vectors are mapped onto a sphere with one extra dimension, where a larger inner product means a
smaller distance (Neyshabur and Srebro, 2015). Each curve orders them by Hilbert key under its own
random projection and shift (Liao, Lopez and Leutenegger, 2001), so neighbours separated on one
curve are close on another. Each query is scored exactly against a window around its position on
every curve, and the top results of all windows are merged and re-ranked.

The required window size depends on the data, so it is calibrated against a brute-force search.
Clustered vectors need a few hundred positions. Unstructured vectors need a sizeable fraction of
each curve, in which case the search costs about as much as a full scan.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.llm.batches import map_rows
from geomarts.llm.hilbert import hilbert_keys
from geomarts.llm.ordering import with_exclusive_prefix_sum
from geomarts.operators.skew import lookup_join, repartition_fixed
from geomarts.sources.scratch import materialize

# Approximate limits on the queries and consecutive curve positions scored by one task.
TILE_QUERIES, TILE_PLACES = 4_096, 16_384

_QUERY_BATCH_SIZE = 64
_SCORES_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for a nearest neighbour search.

    The grid is scaled to a sample of `fit_vectors` vectors, but all vectors are indexed. Each
    window extends `window` positions in both directions. If unset, `window` is the smallest value
    that achieves the target `recall` on a sample of `trial_queries` queries.
    """

    neighbours: int = 20
    curves: int = 8
    dimensions: int = 10
    window: int | None = None
    recall: float = 0.96
    fit_vectors: int = 2_000
    trial_queries: int = 200
    seed: int = 0


def _get_valid_embeddings(rows: DataFrame) -> DataFrame:
    """Return one finite, non-zero `embedding` per `vec_id`, along with its `norm`."""
    norm_sq = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    with_norm = rows.select(
        F.col("vec_id").cast("long"), "embedding", F.sqrt(norm_sq).alias("norm")
    )
    valid_rows = with_norm.filter(
        "vec_id IS NOT NULL AND norm > 0 AND norm < double('infinity')"
    )
    min_embedding = F.min(F.struct("embedding", "norm")).alias("least")
    return materialize(
        valid_rows.groupBy("vec_id").agg(min_embedding).select("vec_id", "least.*")
    )


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        pc.list_flatten(rows["embedding"])
        .to_numpy()
        .astype(float)
        .reshape(len(rows), -1)
    )


def _sample_vectors(rows: DataFrame, sample_size: int, seed: int) -> pa.Table:
    return rows.orderBy(F.xxhash64("vec_id", F.lit(seed))).limit(sample_size).toArrow()


def _project_to_sphere(vectors: np.ndarray, radius: float | None) -> np.ndarray:
    """Scale vectors and append a coordinate that puts them on the unit sphere.

    Indexed vectors share one `radius`. Pass None for queries to normalize each individually, since
    their magnitude does not affect the ranking.
    """
    scaled = vectors / (radius or np.linalg.norm(vectors, axis=1, keepdims=True))
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


class _RandomizedCurves:
    """A set of Hilbert curves, each with its own random projection and grid shift."""

    def __init__(self, sample: np.ndarray, config: SearchConfig):
        rng = np.random.default_rng(config.seed)
        shape = config.curves, sample.shape[1], min(config.dimensions, sample.shape[1])
        self._centre = sample.mean(axis=0)
        self._axes = np.linalg.qr(rng.standard_normal(shape)).Q
        self._side = 12 * ((sample - self._centre) @ self._axes).std() or 1.0
        self._shifts = rng.uniform(0.4, 0.6, (shape[0], shape[2]))

    def keys(self, points: np.ndarray) -> np.ndarray:
        """Return the Hilbert keys of all points on every curve, concatenated in curve order."""
        scaled = (points - self._centre) / self._side
        grids = zip(self._axes, self._shifts)
        return np.concatenate(
            [hilbert_keys(scaled @ axes + shift) for axes, shift in grids]
        )


def _compute_curve_positions(
    vectors: DataFrame, queries: DataFrame, radius: float, config: SearchConfig
) -> DataFrame:
    """Compute the position (`place`) of every vector and query on each `curve`.

    A position is the number of preceding indexed vectors and does not reset between curves.
    """
    sample = _to_matrix(_sample_vectors(vectors, config.fit_vectors, config.seed))
    curves = _RandomizedCurves(_project_to_sphere(sample, radius), config)

    def compute_keys(rows: DataFrame, is_indexed: bool) -> DataFrame:
        def compute_batch_keys(batch: pa.RecordBatch) -> tuple:
            ids = np.tile(batch["vec_id"].to_numpy(), config.curves)
            points = _project_to_sphere(
                _to_matrix(batch), radius if is_indexed else None
            )
            return (
                ids,
                np.repeat(np.arange(config.curves), len(batch)),
                curves.keys(points),
            )

        keys = map_rows(rows, compute_batch_keys, "vec_id long, curve long, key long")
        return keys.withColumn("indexed", F.lit(is_indexed))

    all_keys = materialize(
        compute_keys(vectors, True).union(compute_keys(queries, False))
    )
    order_by = ["curve", "key", "indexed", "vec_id"]
    return materialize(
        with_exclusive_prefix_sum(all_keys, order_by, F.col("indexed"), "place").drop(
            "key"
        )
    )


def _top_k_in_windows(
    queries: pa.Table, vectors: pa.Table | pa.RecordBatch, windows: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the top `k` vectors within each query's window, with their exact scores.

    Candidates are selected with a matrix product. Its rounding can differ between identical
    vectors, so all candidates above or near the cutoff are rescored with a left-to-right sum.
    """
    query_ids = queries["vec_id"].to_numpy()
    points = _to_matrix(queries)
    ids = vectors["vec_id"].to_numpy()
    matrix = _to_matrix(vectors)
    tol = 1e-10 * np.linalg.norm(points, axis=1) * np.linalg.norm(matrix, axis=1).max()
    for start in range(0, len(points), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        offset = windows[batch].min()
        products = points[batch] @ matrix[offset : windows[batch].max()].T
        for i, (row, (low, high)) in enumerate(zip(products, windows[batch]), start):
            approx = row[low - offset : high - offset]
            kth = max(len(approx) - k - 1, 0)
            candidates = low + np.flatnonzero(
                approx >= np.partition(approx, kth)[kth] - tol[i]
            )
            candidates = candidates[ids[candidates] != query_ids[i]]
            scores = np.cumsum(matrix[candidates] * points[i], axis=1)[:, -1]
            top_k = np.lexsort((ids[candidates], -scores))[:k]
            yield np.full(len(top_k), query_ids[i]), ids[candidates[top_k]], scores[
                top_k
            ]


def _rank_top_k(scores: DataFrame, k: int) -> DataFrame:
    window_spec = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = scores.withColumn("rank", F.dense_rank().over(window_spec)).filter(
        F.col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score").distinct()


def _estimate_window_size(
    vectors: DataFrame, queries: DataFrame, positions: DataFrame, config: SearchConfig
) -> int:
    sample = _sample_vectors(queries, config.trial_queries, config.seed)

    def scan_batch(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        full_windows = np.tile([0, len(batch)], (len(sample), 1))
        return map(
            np.concatenate,
            zip(*_top_k_in_windows(sample, batch, full_windows, config.neighbours)),
        )

    ground_truth = _rank_top_k(
        map_rows(vectors, scan_batch, _SCORES_SCHEMA), config.neighbours
    )
    neighbour_positions = positions.filter("indexed").join(
        F.broadcast(ground_truth), "vec_id"
    )
    query_positions = positions.filter("NOT indexed").selectExpr(
        "vec_id AS query_id", "curve", "place AS centre"
    )
    gaps = (
        query_positions.join(F.broadcast(neighbour_positions), ["query_id", "curve"])
        .groupBy("query_id", "vec_id")
        .agg(F.expr("min(abs(place - centre)) + 1 AS gap"))
    )
    return gaps.agg(F.ceil(F.percentile("gap", config.recall))).first()[0] or 0


def _score_windows(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Score each query against the vectors whose `place` is in its range [`low`, `high`)."""
    blocks = F.expr(f"sequence(low div {TILE_PLACES}, (high - 1) div {TILE_PLACES})")
    probes = queries.withColumn("block", F.explode(blocks))
    tile_counts = materialize(
        probes.groupBy("block").agg(F.ceil(F.count("*") / TILE_QUERIES).alias("tiles"))
    )
    probes = lookup_join(probes, tile_counts, ["block"]).withColumn(
        "tile", F.pmod(F.xxhash64("vec_id"), "tiles")
    )
    blocked = vectors.withColumn("block", F.expr(f"place div {TILE_PLACES}")).join(
        tile_counts, "block"
    )
    tiled = blocked.withColumn("tile", F.expr("explode(sequence(0L, tiles - 1))"))

    def score_tile(tile_queries: pa.Table, tile_vectors: pa.Table) -> pa.Table:
        tile_queries = tile_queries.sort_by("low")
        tile_vectors = tile_vectors.sort_by("place")
        windows = (
            np.column_stack([tile_queries["low"], tile_queries["high"]])
            - tile_vectors["place"][0].as_py()
        )
        columns = zip(
            *_top_k_in_windows(
                tile_queries, tile_vectors, windows.clip(0, len(tile_vectors)), k
            )
        )
        return pa.table(
            list(map(np.concatenate, columns)), ["query_id", "vec_id", "score"]
        )

    def group_by_tile(rows: DataFrame, *columns: str):
        names = ["block", "tile", "vec_id", "embedding", *columns]
        return repartition_fixed(
            rows.select(names).toDF(*names), "block", "tile"
        ).groupBy("block", "tile")

    cogrouped = group_by_tile(probes, "low", "high").cogroup(
        group_by_tile(tiled, "place")
    )
    return cogrouped.applyInArrow(score_tile, _SCORES_SCHEMA)


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each query's neighbours as `query_id`, 1-based `rank`, `vec_id` and exact `score`.

    Both inputs must have `vec_id` and `embedding`; other columns are ignored. A query never matches
    its own id, and ties go to the smaller id. Rows are dropped if the id or vector is null, or if
    the vector is zero, has a null or non-finite component, or differs from the most common length.
    Duplicate ids are resolved by keeping the lexicographically smallest vector.
    """
    vectors, queries = _get_valid_embeddings(vectors), _get_valid_embeddings(queries)
    stats = (
        vectors.groupBy(F.size("embedding").alias("width"))
        .agg(F.count("*").alias("total"), F.max("norm").alias("radius"))
        .orderBy(F.desc("total"), "width")
        .first()
    )
    has_expected_size = F.size("embedding") == (stats.width if stats else 0)
    vectors, queries = (
        rows.filter(has_expected_size).drop("norm") for rows in (vectors, queries)
    )
    if queries.isEmpty():
        return _rank_top_k(
            queries.selectExpr("vec_id AS query_id", "vec_id", "0D AS score"), 1
        )

    positions = _compute_curve_positions(vectors, queries, stats.radius, config)
    window_size = config.window or _estimate_window_size(
        vectors, queries, positions, config
    )
    half_width = max(window_size, config.neighbours + 1)
    curve_start = F.col("curve") * stats.total
    windows = positions.filter("NOT indexed").select(
        "vec_id",
        F.greatest(F.col("place") - half_width, curve_start).alias("low"),
        F.least(F.col("place") + half_width, curve_start + stats.total).alias("high"),
    )
    indexed_vectors = (
        positions.filter("indexed").select("vec_id", "place").join(vectors, "vec_id")
    )
    scores = _score_windows(
        indexed_vectors, windows.join(queries, "vec_id"), config.neighbours
    )
    return _rank_top_k(scores, config.neighbours)
