"""Exact nearest-neighbour joins on the sphere, with no distance limit.

A spatial index avoids a cross join of points and sites. The globe is partitioned into cells (see
`functions.cube`), each cell stores the sites that can be nearest to some point in it, and cells
with many candidates are subdivided. Each point is then compared only with its own cell's
candidates, stored as one short array.

Points have `lat` and `lon`. Sites have `site_lat`, `site_lon` and a unique `site_id`, which breaks
ties. Up to `BROADCAST_SITES` sites are indexed once and broadcast, so the points are read once and
not shuffled. Above that threshold, Spark builds the index and both sides stay distributed.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.functions.geo import arc_km_sql, haversine_sql, has_valid_coordinates
from geomarts.operators import site_index, site_partitions
from geomarts.operators.skew import lookup_join
from geomarts.sources.scratch import materialize

BROADCAST_SITES = 100_000


def nearest_join(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Add the nearest site's ID, attributes and distance in kilometres (`dist`) to each point.

    All points are preserved. The added columns are null if the point has invalid coordinates or
    no site has valid ones.
    """
    sites = sites.filter(has_valid_coordinates("site_lat", "site_lon"))
    site_cols = [name for name in sites.columns if name not in ("site_lat", "site_lon")]
    collected_sites = _collect_if_small(sites, BROADCAST_SITES)
    if collected_sites is None:
        nearest = materialize(
            _select_nearest_candidate(site_partitions.with_candidates(points, sites, 1))
        )
        joined = lookup_join(nearest, sites.select(*site_cols), ["site_id"], "left")
    else:
        index = site_index.build(collected_sites, 1)
        nearest = _select_nearest_candidate(
            index.with_candidates(points), index.longest_list
        )
        site_attributes = points.sparkSession.createDataFrame(
            collected_sites.select(site_cols)
        )
        joined = nearest.join(F.broadcast(site_attributes), "site_id", "left")
    return joined.select(*points.columns, "dist", *site_cols)


def with_nearest_sites(points: DataFrame, sites: DataFrame, k: int) -> DataFrame:
    """Add `nearest`, a sorted array of (`dist`, `site_id`) structs for the `k` nearest sites.

    The array is shorter if fewer than `k` sites have valid coordinates, and null if the point has
    no candidates.
    """
    sites = sites.filter(has_valid_coordinates("site_lat", "site_lon"))
    collected_sites = _collect_if_small(sites, BROADCAST_SITES // k)
    if collected_sites is None:
        candidates = site_partitions.with_candidates(points, sites, k)
    else:
        candidates = site_index.build(collected_sites, k).with_candidates(points)
    distance_struct = f"struct({arc_km_sql(_site_haversine_sql('site'))} AS dist, site.site_id AS site_id)"
    nearest = f"slice(sort_array(transform(_sites, site -> {distance_struct})), 1, {k}) AS nearest"
    return candidates.selectExpr(*points.columns, nearest)


def _collect_if_small(sites: DataFrame, max_rows: int) -> pa.Table | None:
    table = sites.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def _site_haversine_sql(site: str) -> str:
    return haversine_sql("lat", "lon", f"{site}.site_lat", f"{site}.site_lon")


def _site_sort_key_sql(site: str) -> str:
    """Return SQL for a site's (haversine, ID) sort key, which is null if the site is null."""
    sort_key = (
        f"struct({_site_haversine_sql(site)} AS _haversine, {site}.site_id AS site_id)"
    )
    return f"IF({site} IS NULL, NULL, {sort_key})"


def _select_nearest_candidate(
    points: DataFrame, max_candidates: int = site_index.LONG_LIST
) -> DataFrame:
    """Replace each point's `_sites` array with the `site_id` and `dist` of the nearest candidate.

    Spark generates code for plain expressions but interprets lambdas, so the array scan is
    unrolled. The JVM does not JIT-compile methods over 8 kB, which constrains where the distance
    expression can go in the plan.
    """
    point_cols = [name for name in points.columns if name != "_sites"]
    candidate_cols = [
        f"_site{n}" for n in range(min(max(max_candidates, 2), site_index.LONG_LIST))
    ]
    unrolled = points.selectExpr(
        "*", *(f"get(_sites, {n}) AS {name}" for n, name in enumerate(candidate_cols))
    )
    best = f"least({', '.join(map(_site_sort_key_sql, candidate_cols))})"
    if max_candidates > site_index.SHORT_LIST:
        # The lambda handles any remaining candidates and makes Spark split the projection
        # into multiple methods.
        remaining = f"slice(_sites, {len(candidate_cols) + 1}, size(_sites))"
        best_remaining = (
            f"array_min(transform({remaining}, site -> {_site_sort_key_sql('site')}))"
        )
        unrolled = unrolled.selectExpr(
            *point_cols, f"least({best}, {best_remaining}) AS _best"
        )
        best = "_best"

    # A generator compiles to its own method and stops downstream filters from repeating the search.
    nearest = unrolled.selectExpr(*point_cols, f"inline_outer(array({best}))")
    return nearest.selectExpr(
        *point_cols, "site_id", f"{arc_km_sql('_haversine')} AS dist"
    )
