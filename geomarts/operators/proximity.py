"""Spatial distance joins: equi-join on grid cell, then filter by exact distance."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.functions.geo import distance_km
from geomarts.functions.grid import BandGrid
from geomarts.operators.skew import lookup_join, many_to_many_join
from geomarts.sources.scratch import materialize

BROADCAST_CELLS = 500_000

_MIN_CELL_KM = 0.001

# Each circle is indexed in the finest grid whose cells are at least an eighth of its radius.
_CIRCLE_GRIDS = (BandGrid(4.0), BandGrid(128.0), BandGrid(4096.0))
_CELLS_PER_RADIUS = 8


def radius_join(
    points: DataFrame, others: DataFrame, radius_km: float, on: Sequence[str] = ()
) -> DataFrame:
    """Join each point to the rows of `others` within `radius_km` that match on the `on` keys.

    Coordinates are `lat` and `lon` in `points`, and `other_lat` and `other_lon` in `others`. The
    distance is added as `km`. The candidate pairs are a small multiple of those returned, and
    skewed cells are spread across tasks. `points` is read twice.
    """
    if not radius_km >= 0:
        raise ValueError(f"radius_km must not be negative, got {radius_km}")
    grid = BandGrid(max(radius_km, _MIN_CELL_KM))
    point_cells = points.withColumn("cell", grid.cell())
    covering_cells = grid.covering(others, radius_km, "other_lat", "other_lon")
    return (
        many_to_many_join(point_cells, covering_cells, ["cell", *on])
        .withColumn("km", distance_km("lat", "lon", "other_lat", "other_lon"))
        .filter(F.col("km") <= radius_km)
        .drop("cell")
    )


def circle_join(points: DataFrame, circles: DataFrame) -> DataFrame:
    """Join each point with coordinates to the circles that contain it, adding the distance `km`.

    Each circle has its own `centre_lat`, `centre_lon` and `radius_km`, and covers a bounded number
    of cells. If there are few enough cells, they are broadcast to avoid shuffling the points.
    """
    too_fine = (
        F.col("radius_km") > _CELLS_PER_RADIUS * g.cell_km for g in _CIRCLE_GRIDS[:-1]
    )
    indexed = circles.withColumn(
        "_grid", sum(condition.cast("int") for condition in too_fine)
    )
    coverings = (
        grid.covering(
            indexed.filter(F.col("_grid") == n),
            indexed.radius_km,
            "centre_lat",
            "centre_lon",
        )
        for n, grid in enumerate(_CIRCLE_GRIDS)
    )
    cells = materialize(reduce(DataFrame.unionByName, coverings))
    cells_per_grid = dict(cells.groupBy("_grid").count().collect()) or {0: 0}

    point_cells = (
        F.struct(F.lit(n).alias("_grid"), _CIRCLE_GRIDS[n].cell().alias("cell"))
        for n in sorted(cells_per_grid)
    )
    probes = points.select("*", F.inline(F.array(*point_cells)))
    if sum(cells_per_grid.values()) <= BROADCAST_CELLS:
        candidates = probes.join(F.broadcast(cells), ["_grid", "cell"])
    else:
        candidates = lookup_join(probes, cells, ["_grid", "cell"])
    return (
        candidates.withColumn(
            "km", distance_km("lat", "lon", "centre_lat", "centre_lon")
        )
        .filter(F.col("km") <= F.col("radius_km"))
        .drop("_grid", "cell")
    )
