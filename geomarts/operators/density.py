"""Exact density-based clustering (DBSCAN) without enumerating neighbour pairs in dense regions.

Grid cells are small enough that all points in a cell are neighbours. Every point in a dense cell
is therefore a core point, and only points in sparse cells need individual neighbour counts.
Clusters are then connected components of cells rather than of points (Gunawan, "A faster
algorithm for DBSCAN", 2013).
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.functions.geo import (
    EARTH_RADIUS_KM,
    chord_length,
    distance_km,
    unit_vector,
)
from geomarts.functions.grid import BandGrid
from geomarts.operators.contraction import both_directions, connected_components
from geomarts.operators.proximity import radius_join
from geomarts.operators.ranking import first_per_group
from geomarts.operators.skew import (
    lookup_join,
    many_to_many_join,
    split_by_key_count,
    repartition_fixed,
)
from geomarts.sources.scratch import materialize

_POSITION_COLUMNS = ["lat", "lon"]
_CELL_PAIR_COLUMNS = ["home", "cell"]

# Cell side / radius: just under 1 / sqrt(2), so that the cell diagonal is within the radius.
_CELL_TO_RADIUS_RATIO = 0.7

# Owners with at most this many points are batched, and each batch is clustered in a single task.
SMALL_OWNER = 4096
_POINTS_PER_BATCH = 50_000


def density_clusters(
    points: DataFrame, key: str, radius_km: float, min_neighbours: int
) -> DataFrame:
    """Return each point's DBSCAN `role` and `cluster_id`.

    `points` must be materialized and have valid coordinates and a unique `key`.

    A point with at least `min_neighbours` others within the radius is `core`. Connected core points
    form a cluster, whose ID is the minimum core key. A non-core point with a core neighbour is
    `border` and joins the neighbouring cluster with the lowest ID. All other points are `noise`.
    """
    grid = BandGrid(radius_km * _CELL_TO_RADIUS_RATIO)
    positions = materialize(
        points.groupBy(*_POSITION_COLUMNS)
        .agg(F.count("*").alias("points"), F.min(key).alias("least_key"))
        .withColumn("home", grid.cell())
    )
    is_core = (F.sum("points") > min_neighbours).alias("is_core")
    positions = materialize(
        lookup_join(positions, positions.groupBy("home").agg(is_core), ["home"])
    )

    sparse_positions = positions.filter("NOT is_core").drop("is_core")
    probes = sparse_positions.selectExpr("lat AS other_lat", "lon AS other_lon")
    neighbours = materialize(
        radius_join(positions.select(*_POSITION_COLUMNS, "points"), probes, radius_km)
    )
    probe_coords = F.col("other_lat").alias("lat"), F.col("other_lon").alias("lon")
    classified_sparse = sparse_positions.join(
        neighbours.groupBy(*probe_coords).agg(is_core), _POSITION_COLUMNS
    )
    core = materialize(positions.unionByName(classified_sparse).filter("is_core"))

    clustered = _with_cluster_ids(core, _find_connected_cells(core, grid, radius_km))
    border = (
        lookup_join(neighbours, clustered, _POSITION_COLUMNS)
        .groupBy(*probe_coords)
        .agg(F.min("cluster_id").alias("cluster_id"))
        .join(core, _POSITION_COLUMNS, "left_anti")
    )
    roles = clustered.withColumn("role", F.lit("core")).unionByName(
        border.withColumn("role", F.lit("border"))
    )
    labelled = lookup_join(points, roles, _POSITION_COLUMNS, "left").fillna(
        {"role": "noise"}
    )
    return labelled.select(key, "role", "cluster_id")


def single_linkage_clusters(
    points: DataFrame, owner_col: str, radius_km: float
) -> DataFrame:
    """Add a single-linkage `cluster` ID, linking points within `radius_km` of each other.

    `points` must be materialized and have valid coordinates. Only points with the same `owner_col`
    value are linked, and an owner may have any number of points. Small owners are shuffled once,
    in batches that never split an owner; the rest are clustered with grid joins. In both cases,
    the cluster ID is its minimum cell ID.
    """
    grid = BandGrid(radius_km * _CELL_TO_RADIUS_RATIO)
    small, large = split_by_key_count(
        points.dropna(subset=owner_col), owner_col, SMALL_OWNER
    )
    batch_id = F.pmod(
        F.xxhash64(owner_col), F.lit(points.count() // _POINTS_PER_BATCH + 1)
    )
    batched = small.withColumns({"cluster": grid.cell(), "_batch": batch_id})
    clustered = (
        repartition_fixed(batched, "_batch")
        .groupBy("_batch")
        .applyInArrow(_make_sweep_clusterer(owner_col, radius_km), batched.schema)
        .select(*points.columns, "cluster")
    )
    remaining = materialize(points.filter(F.isnull(owner_col)).unionByName(large))
    return (
        clustered
        if remaining.isEmpty()
        else clustered.union(
            _cluster_by_connected_cells(remaining, owner_col, grid, radius_km)
        )
    )


def _make_sweep_clusterer(
    owner_col: str, radius_km: float
) -> Callable[[pa.Table], pa.Table]:
    """Build an Arrow function that labels each point with the minimum `cluster` in its component.

    Uses a sweep line with union-find. Each owner's points are sorted by latitude and compared at
    increasing offsets until the latitude difference alone exceeds the radius. The distance
    calculation is skipped for pairs that are already connected.
    """

    def cluster_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by(
            [(name, "ascending") for name in (owner_col, *_POSITION_COLUMNS)]
        )
        owner, lat, lon, cell = (
            batch[name].to_numpy()
            for name in (owner_col, *_POSITION_COLUMNS, "cluster")
        )
        max_lat_diff = np.degrees(radius_km / EARTH_RADIUS_KM) + 1e-9
        cos_lat = np.cos(np.radians(lat))
        root = np.arange(len(lat))
        active = np.arange(len(lat))
        for offset in range(1, len(lat)):
            active = active[active + offset < len(lat)]
            candidates = active + offset
            active = active[
                (owner[candidates] == owner[active])
                & (lat[candidates] - lat[active] <= max_lat_diff)
            ]
            if not active.size:
                break
            idx = active[root[active] != root[active + offset]]
            hav_lat, hav_lon = (
                np.sin(np.radians(v[idx + offset] - v[idx]) / 2) ** 2
                for v in (lat, lon)
            )
            haversine = np.minimum(
                hav_lat + cos_lat[idx] * cos_lat[idx + offset] * hav_lon, 1
            )
            idx = idx[2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(haversine)) <= radius_km]
            while (idx := idx[root[idx] != root[idx + offset]]).size:
                pair_roots = root[idx], root[idx + offset]
                np.minimum.at(root, np.maximum(*pair_roots), np.minimum(*pair_roots))
                while not np.array_equal(next_root := root[root], root):
                    root = next_root
        min_cell = cell.copy()
        np.minimum.at(min_cell, root, cell)
        return batch.set_column(
            batch.column_names.index("cluster"), "cluster", [min_cell[root]]
        )

    return cluster_batch


def _cluster_by_connected_cells(
    points: DataFrame, owner_col: str, grid: BandGrid, radius_km: float
) -> DataFrame:
    keyed_points = points.withColumn("home", _owner_cell_key(grid.cell(), owner_col))
    positions = materialize(keyed_points.select("home", *_POSITION_COLUMNS).distinct())
    cell_edges = _find_connected_cells(positions, grid, radius_km, owned=True)
    components = connected_components(both_directions(cell_edges, *_CELL_PAIR_COLUMNS))
    labelled = lookup_join(
        keyed_points,
        materialize(components.selectExpr("node AS home", "group")),
        ["home"],
        "left",
    )
    return labelled.select(
        *points.columns, F.coalesce("group.cell", "home.cell").alias("cluster")
    )


def _owner_cell_key(cell: Column, owner_col: str) -> Column:
    return F.struct(F.col(owner_col).alias("owner"), cell.alias("cell"))


def _find_connected_cells(
    core: DataFrame, grid: BandGrid, radius_km: float, owned: bool = False
) -> DataFrame:
    """Return the cell pairs (`home`, `cell`) that have core points within the radius of each other.

    Nearly all pairs are resolved by testing the point in each cell that is closest to the other's
    bounding box. Only the remaining pairs need a pairwise comparison of the points within the
    radius of that box.
    """
    vectors = core.select("home", *_POSITION_COLUMNS).withColumns(unit_vector())
    bounds = (
        F.expr(f"{agg}({a}) AS {agg}_{a}") for a in "xyz" for agg in ("min", "max")
    )
    bounding_boxes = vectors.groupBy(F.col("home").alias("cell")).agg(*bounds)
    squared_box_distance = " + ".join(
        f"pow(greatest(min_{a} - {a}, {a} - max_{a}, 0), 2)" for a in "xyz"
    )
    covering_cells = grid.covering(vectors, radius_km)
    if owned:
        covering_cells = covering_cells.withColumn(
            "cell", _owner_cell_key(F.col("cell"), "home.owner")
        )
    candidates = materialize(
        lookup_join(covering_cells.filter("cell <> home"), bounding_boxes, ["cell"])
        .selectExpr(
            *_CELL_PAIR_COLUMNS,
            *_POSITION_COLUMNS,
            f"sqrt({squared_box_distance}) AS gap",
        )
        .filter(F.col("gap") <= chord_length(radius_km) + 1e-12)
    )

    def reverse_pairs(df: DataFrame) -> DataFrame:
        return df.filter("home > cell").selectExpr(
            "cell AS home", "home AS cell", "lat AS other_lat", "lon AS other_lon"
        )

    within_radius = (
        distance_km(*_POSITION_COLUMNS, "other_lat", "other_lon") <= radius_km
    )
    closest = first_per_group(
        candidates, _CELL_PAIR_COLUMNS, ["gap", *_POSITION_COLUMNS]
    )
    checked = materialize(
        closest.join(reverse_pairs(closest), _CELL_PAIR_COLUMNS).select(
            *_CELL_PAIR_COLUMNS, within_radius.alias("touch")
        )
    )
    unresolved = lookup_join(
        candidates, checked.filter("NOT touch"), _CELL_PAIR_COLUMNS, "left_semi"
    )
    confirmed = (
        many_to_many_join(unresolved, reverse_pairs(candidates), _CELL_PAIR_COLUMNS)
        .filter(within_radius)
        .select(*_CELL_PAIR_COLUMNS)
    )
    return (
        checked.filter("touch").select(*_CELL_PAIR_COLUMNS).union(confirmed.distinct())
    )


def _with_cluster_ids(core: DataFrame, cell_edges: DataFrame) -> DataFrame:
    """Return `lat`, `lon` and `cluster_id` for each core position."""
    components = connected_components(both_directions(cell_edges, *_CELL_PAIR_COLUMNS))
    cells = materialize(
        core.groupBy("home")
        .agg(F.min("least_key").alias("least_key"))
        .join(components.withColumnRenamed("node", "home"), "home", "left")
        .select("home", "least_key", F.coalesce("group", "home").alias("group"))
    )
    cluster_ids = cells.groupBy("group").agg(F.min("least_key").alias("cluster_id"))
    cell_clusters = lookup_join(cells, cluster_ids, ["group"]).select(
        "home", "cluster_id"
    )
    return materialize(
        lookup_join(core, cell_clusters, ["home"]).select(
            *_POSITION_COLUMNS, "cluster_id"
        )
    )
