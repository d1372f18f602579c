"""Geometric medians on the sphere, computed in parallel for groups of any size.

Spark aggregates each group's positions into weighted cells that are fine near an estimated centre
and coarse far from it. This gives at most tens of thousands of cells regardless of group size, so
their median is computed in memory. The result is then validated against all positions, and groups
that have not converged run another iteration centred on it.

The convergence check uses an error bound. The optimum is at most twice the mean distance away, so
the possible improvement is at most that distance times the gradient norm of the mean distance.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.functions.geo import EARTH_RADIUS_KM, unit_vector
from geomarts.operators.skew import SkewedKeys, repartition_fixed
from geomarts.sources.schemas import DOUBLE, columns
from geomarts.sources.scratch import materialize

_AXES = ("x", "y", "z")
_CENTRE_COLUMNS = [f"centre_{a}" for a in _AXES]

# In the first iteration, a cell's side is at most its distance from the centre divided by this.
_CELLS_PER_DISTANCE = 8

# One metre on the unit sphere. Used to smooth distances so that the gradient is defined everywhere.
_METRE_IN_RADIANS = 0.001 / EARTH_RADIUS_KM


def geometric_medians(
    positions: DataFrame, group_col: str, tolerance: float = 0.005
) -> DataFrame:
    """Return each group's median (`lat`, `lon`), `positions` count and mean distance (`mean_km`).

    `mean_km` exceeds the true minimum by at most the relative `tolerance`, plus three metres.
    """
    points = materialize(positions.select(group_col, "lat", "lon"))
    skewed_keys = SkewedKeys(points, [group_col])
    vectors = points.withColumns(unit_vector())
    means = (F.avg(a).alias(name) for a, name in zip(_AXES, _CENTRE_COLUMNS))
    estimates = materialize(vectors.groupBy(group_col).agg(*means))
    resolution = _CELLS_PER_DISTANCE
    results = []
    has_converged = (
        2 * F.col("slope") * F.col("mean_km") <= tolerance * F.col("mean_km") + 0.001
    )

    while not results or not estimates.isEmpty():
        cells = _aggregate_weighted_cells(
            skewed_keys.join(vectors, estimates), group_col, resolution
        )
        centres = materialize(
            _compute_weiszfeld_medians(cells, group_col, flat_slope=tolerance / 5)
        )
        evaluated = materialize(
            _evaluate_centres(skewed_keys.join(vectors, centres), group_col)
        )
        results.append(evaluated.filter(has_converged))
        # Refinement eventually gives each position its own cell, which guarantees termination.
        estimates = evaluated.filter(~has_converged).select(group_col, *_CENTRE_COLUMNS)
        resolution = 1.5 * resolution

    return reduce(DataFrame.union, results).selectExpr(
        group_col,
        "degrees(atan2(centre_z, hypot(centre_x, centre_y))) AS lat",
        "degrees(atan2(centre_y, centre_x)) AS lon",
        "positions",
        "mean_km",
    )


def _evaluate_centres(vectors: DataFrame, group_col: str) -> DataFrame:
    """Compute each centre's `positions` count, `mean_km` and gradient norm (`slope`)."""
    chord = F.sqrt(
        sum((F.col(a) - F.col(c)) ** 2 for a, c in zip(_AXES, _CENTRE_COLUMNS))
    )
    angle = F.col("angle")
    scale = F.zeroifnull(
        F.try_divide(
            angle / F.hypot(angle, F.lit(_METRE_IN_RADIANS)), F.sin(angle) + 1e-12
        )
    )
    neg_gradient = (
        F.avg((F.col(a) - F.cos(angle) * F.col(c)) * scale)
        for a, c in zip(_AXES, _CENTRE_COLUMNS)
    )
    return (
        vectors.withColumn("angle", 2 * F.asin(F.least(chord / 2, F.lit(1.0))))
        .groupBy(group_col, *_CENTRE_COLUMNS)
        .agg(
            F.count("*").alias("positions"),
            (EARTH_RADIUS_KM * F.avg(angle)).alias("mean_km"),
            F.sqrt(sum(component**2 for component in neg_gradient)).alias("slope"),
        )
    )


def _aggregate_weighted_cells(
    vectors: DataFrame, group_col: str, resolution: float
) -> DataFrame:
    """Bin positions around their centre and return each cell's count (`weight`) and mean vector."""
    offsets = [F.col(a) - F.col(c) for a, c in zip(_AXES, _CENTRE_COLUMNS)]
    distance = F.sqrt(sum(offset * offset for offset in offsets)) + _METRE_IN_RADIANS
    return (
        vectors.withColumn("side", F.pow(2.0, F.floor(F.log2(distance))) / resolution)
        .groupBy(
            group_col, "side", *(F.floor(offset / F.col("side")) for offset in offsets)
        )
        .agg(F.count("*").alias("weight"), *(F.avg(a).alias(a) for a in _AXES))
        .select(group_col, "weight", *_AXES)
    )


def _compute_weiszfeld_medians(
    cells: DataFrame, group_col: str, flat_slope: float
) -> DataFrame:
    """Run Weiszfeld's algorithm per group until the gradient norm is below `flat_slope`.

    The mean distance has a single minimum unless positions lie a quarter of the globe away. In that
    case, every cell is evaluated and the best is used as a second starting point. The helpers are
    nested so that they can be serialized to executors that do not have this package installed.
    """

    def normalize(vectors: np.ndarray) -> np.ndarray:
        # The epsilon gives zero vectors a defined direction.
        return (vectors + 1e-15) / np.linalg.norm(
            vectors + 1e-15, axis=-1, keepdims=True
        )

    def angular_distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
        return 2 * np.arcsin(np.minimum(np.linalg.norm(points - centre, axis=1) / 2, 1))

    def run_weiszfeld(
        points: np.ndarray, weights: np.ndarray, centre: np.ndarray
    ) -> np.ndarray:
        while True:
            distances = angular_distances(points, centre)
            inv_distance_weights = weights / np.hypot(distances, _METRE_IN_RADIANS)
            tangent_scale = distances / (np.sin(distances) + 1e-12)
            neg_gradient = (inv_distance_weights * tangent_scale) @ (
                points - np.outer(np.cos(distances), centre)
            )
            if np.linalg.norm(neg_gradient) < flat_slope:
                return centre
            centre = normalize(centre + neg_gradient / inv_distance_weights.sum())

    def compute_median(table: pa.Table) -> pa.Table:
        table = table.sort_by([(a, "ascending") for a in _AXES])
        points = normalize(np.stack([table[a].to_numpy() for a in _AXES], axis=1))
        weights = table["weight"].to_numpy() / table["weight"].to_numpy().sum()

        def mean_angle(centre: np.ndarray) -> float:
            return weights @ angular_distances(points, centre)

        best = run_weiszfeld(points, weights, normalize(weights @ points))
        if angular_distances(points, best).max() + 2 * mean_angle(best) > np.pi / 2:
            best = min(
                best,
                run_weiszfeld(points, weights, min(points, key=mean_angle)),
                key=mean_angle,
            )
        return pa.table(
            {
                group_col: table[group_col][:1],
                **{c: [value] for c, value in zip(_CENTRE_COLUMNS, best)},
            }
        )

    schema = columns(
        **{group_col: cells.schema[group_col].dataType},
        **dict.fromkeys(_CENTRE_COLUMNS, DOUBLE),
    )
    return (
        repartition_fixed(cells, group_col)
        .groupBy(group_col)
        .applyInArrow(compute_median, schema)
    )
