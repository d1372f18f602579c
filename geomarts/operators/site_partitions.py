"""Nearest-neighbour candidates per occupied grid cell, for any number of sites.

This is the distributed version of `site_index`, run as Spark jobs one cell level at a time. Only
cells that contain points are visited, and a cell's sites are collected into an array only once few
remain.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.functions import cube
from geomarts.functions.geo import unit_vector
from geomarts.operators.ranking import top_per_group
from geomarts.operators.skew import SkewedKeys, lookup_join
from geomarts.sources.scratch import materialize

# A cell is split again while it has more than this many candidates beyond the k requested.
SPARE_SITES = 48

# Each candidate fans out to up to 64 child cells, so a task gets fewer rows than in a lookup join.
_CANDIDATES_PER_PARTITION = 4096

_SITE_COLUMNS = ("site_id", "site_lat", "site_lon")
_PRUNING_SITE_COLUMNS = ("_closeness", "_a", "_b")
_CLOSENESS_SQL = "_a * _u + _b * _v + _w"


def with_candidates(points: DataFrame, sites: DataFrame, k: int) -> DataFrame:
    """Add a `_sites` array that includes the `k` nearest sites; null if coordinates are missing."""
    projected_points = materialize(cube.with_cube_position(points))
    # Only the first k sites at each position can ever be selected.
    eligible = top_per_group(
        sites.select(*_SITE_COLUMNS), _SITE_COLUMNS[1:], ["site_id"], k
    )
    candidates = materialize(_project_onto_faces(eligible))

    leaf_candidates, splits = [], []
    for level in range(1, cube.MAX_LEVEL + 1):
        children = _find_occupied_children(
            projected_points, splits[-1] if splits else None, level
        )
        candidates = materialize(_propagate_candidates(candidates, children, level, k))
        sizes = candidates.groupBy("_cell").agg(F.count("*").alias("_size"))
        split_cells = materialize(sizes.filter(F.col("_size") > SPARE_SITES + k))
        if level == cube.MAX_LEVEL or split_cells.isEmpty():
            leaf_candidates.append(candidates)
            break
        skewed_cells = SkewedKeys(candidates, ["_cell"])
        leaf_candidates.append(skewed_cells.join(candidates, split_cells, "left_anti"))
        candidates = skewed_cells.join(candidates, split_cells, "left_semi")
        splits.append(split_cells)

    candidate_lists = (
        reduce(DataFrame.unionByName, leaf_candidates)
        .groupBy("_cell")
        .agg(F.collect_list(F.struct(*_SITE_COLUMNS)).alias("_sites"))
    )
    joined = lookup_join(
        _with_leaf_cell(projected_points, splits),
        materialize(candidate_lists),
        ["_cell"],
        "left",
    )
    return joined.select(*points.columns, "_sites")


def _project_onto_faces(sites: DataFrame) -> DataFrame:
    """Return one row per site and level-0 `_cell`, with face coordinates `_a`, `_b` and `_w`."""
    faces = (
        f"struct({cube.FIRST_FACE + n << cube.ROW_BITS}L AS _cell,"
        f" {a} AS _a, {b} AS _b, {sign} * {w} AS _w)"
        for n, (a, b, w, sign) in enumerate(cube.FACES)
    )
    vectors = sites.withColumns(unit_vector("site_lat", "site_lon"))
    return vectors.selectExpr(*_SITE_COLUMNS, f"inline(array({', '.join(faces)}))")


def _find_occupied_children(
    points: DataFrame, parents: DataFrame | None, level: int
) -> DataFrame:
    """Return each `_child` of `parents` containing a point, with its parent `_cell` and centre."""
    cells = points.dropna(subset="_column").selectExpr(
        f"{cube.cell_sql(level - 1)} AS _cell", f"{cube.cell_sql(level)} AS _child"
    )
    if parents is not None:
        cells = lookup_join(cells, parents, ["_cell"], "left_semi")
    u, v = cube.cell_centre("_child", level)
    return materialize(cells.distinct().withColumns({"_u": u, "_v": v}))


def _with_leaf_cell(points: DataFrame, splits: list[DataFrame]) -> DataFrame:
    """Add each point's leaf `_cell` by descending through the split cells of each level."""
    points = points.withColumn("_cell", F.expr(cube.cell_sql(1)))
    for level, split_cells in enumerate(splits, start=1):
        next_cell = F.expr(f"IF(_size IS NULL, _cell, {cube.cell_sql(level + 1)})")
        points = lookup_join(points, split_cells, ["_cell"], "left").withColumn(
            "_cell", next_cell
        )
        points = points.drop("_size")
    return points


def _select_pruning_sites(candidates: DataFrame, k: int) -> DataFrame:
    """Select `k` distinct sites near each child's centre, as `_closeness<n>`, `_a<n>` and `_b<n>`.

    Pruning is correct with any choice of sites. To avoid a full sort, sites are hashed into
    buckets, and the top `k` are taken from the nearest of each bucket. Trailing columns are null
    if there are too few.
    """
    child_keys = ("_cell", "_child", "_u", "_v")
    bucket = F.expr(f"pmod(hash(site_id), {2 * k - 1})")
    nearest_in_bucket = (
        F.expr(f"max_by({name}, _closeness) AS {name}")
        for name in _PRUNING_SITE_COLUMNS
    )
    top_k_exprs = (
        f"get(_best, {n}).{name} AS {name}{n}"
        for n in range(k)
        for name in _PRUNING_SITE_COLUMNS
    )
    return (
        candidates.withColumn("_closeness", F.expr(_CLOSENESS_SQL))
        .groupBy(*child_keys, bucket)
        .agg(*nearest_in_bucket)
        .groupBy(*child_keys)
        .agg(
            F.sort_array(
                F.collect_list(F.struct(*_PRUNING_SITE_COLUMNS)), asc=False
            ).alias("_best")
        )
        .selectExpr(*child_keys, *top_k_exprs)
    )


def _propagate_candidates(
    candidates: DataFrame, children: DataFrame, level: int, k: int
) -> DataFrame:
    """Propagate candidates to each child cell, unless `k` other sites are nearer throughout it."""

    def not_dominated_sql(n: int) -> str:
        slack = f"(abs(_a{n} - _a) + abs(_b{n} - _b)) * {cube.cell_half_width(level)}D"
        return f"_closeness{n} - ({_CLOSENESS_SQL}) <= {slack} + {cube.TOLERANCE}D"

    skewed_cells = SkewedKeys(candidates, ["_cell"], _CANDIDATES_PER_PARTITION)
    return (
        skewed_cells.pair(
            candidates,
            _select_pruning_sites(skewed_cells.pair(candidates, children), k),
        )
        .filter(" OR ".join([f"_a{k - 1} IS NULL", *map(not_dominated_sql, range(k))]))
        .select(F.col("_child").alias("_cell"), *_SITE_COLUMNS, "_a", "_b", "_w")
    )
