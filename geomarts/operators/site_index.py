"""Spatial index of nearest-neighbour candidates per grid cell, for a small set of sites.

The index has a bounded size, so it is built in memory and broadcast to the points.
"""

from collections import deque
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.functions import cube

# A cell is split while its candidates exceed this fraction of all sites, clamped to these bounds.
_SHARE_PER_CELL = 1 / 200
SHORT_LIST, LONG_LIST = 5, 48

# Caps the index size, at 64 cells per split. Unsplit cells just keep more candidates.
_MAX_CELL_SPLITS = 4096

# Before a cell is split, its candidates are pruned against this many sites nearest its centre.
_NUM_PRUNING_SITES = 32

_COMPARISONS_PER_BATCH = 16_384


@dataclass(frozen=True)
class SiteIndex:
    """`cells` holds each leaf `_cell`'s candidate `_sites`; `cut` lists split cells by level."""

    cells: pa.Table
    cut: list[list[int]]
    longest_list: int

    def with_candidates(self, points: DataFrame) -> DataFrame:
        """Add the candidate `_sites` of each point's leaf cell; null if it has no coordinates."""
        leaf_sql = cube.cell_sql(len(self.cut))
        for level, cell_ids in reversed(list(enumerate(self.cut))):
            level_sql = cube.cell_sql(level)
            split_ids = ", ".join(f"{cell_id}L" for cell_id in cell_ids)
            leaf_sql = f"IF({level_sql} IN ({split_ids}), {leaf_sql}, {level_sql})"
        return (
            cube.with_cube_position(points)
            .selectExpr(*points.columns, f"{leaf_sql} AS _cell")
            .join(
                F.broadcast(points.sparkSession.createDataFrame(self.cells)),
                "_cell",
                "left",
            )
            .drop("_cell")
        )


def build(sites: pa.Table, k: int) -> SiteIndex:
    """Index sites with coordinates so that each cell includes the `k` nearest to any point in it."""
    sites = _limit_sites_per_position(
        sites.select(["site_id", "site_lat", "site_lon"]), k
    )
    max_candidates = np.clip(
        len(sites) * _SHARE_PER_CELL, SHORT_LIST, LONG_LIST
    ) + 3 * (k - 1)
    all_indices = np.arange(len(sites))
    faces = enumerate(_project_onto_faces(sites), start=cube.FIRST_FACE)
    queue = deque((coords, all_indices, column, 0, 0) for column, coords in faces)
    leaves = {}
    split_cells = [[] for _ in range(cube.MAX_LEVEL)]
    splits_left = _MAX_CELL_SPLITS

    while queue:
        coords, candidates, column, row, level = queue.popleft()
        if len(candidates) > max_candidates:
            (mask,) = _compute_candidate_mask(
                coords[candidates], [column], [row], level, k, k + _NUM_PRUNING_SITES
            )
            candidates = candidates[mask]
        cell = (column << cube.ROW_BITS) + row
        if (
            len(candidates) <= max_candidates
            or level == cube.MAX_LEVEL
            or not splits_left
        ):
            leaves[cell] = candidates
            continue
        split_cells[level].append(cell)
        splits_left -= 1
        dx, dy = np.divmod(np.arange(cube.SPLIT**2), cube.SPLIT)
        columns = (column * cube.SPLIT + dx).tolist()
        rows = (row * cube.SPLIT + dy).tolist()
        child_masks = _compute_candidate_mask(
            coords[candidates], columns, rows, level + 1, k, k + 2
        )
        for mask, *child in zip(child_masks, columns, rows):
            queue.append((coords, candidates[mask], *child, level + 1))

    lengths = [len(candidates) for candidates in leaves.values()]
    leaf_sites = sites.take(np.concatenate(list(leaves.values())))
    entries = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in leaf_sites.columns],
        leaf_sites.column_names,
    )
    candidate_lists = pa.ListArray.from_arrays(
        np.cumsum([0, *lengths], dtype=np.int32), entries
    )
    cells = pa.table({"_cell": list(leaves), "_sites": candidate_lists})
    return SiteIndex(
        cells, [cell_ids for cell_ids in split_cells if cell_ids], max(lengths)
    )


def _limit_sites_per_position(sites: pa.Table, k: int) -> pa.Table:
    """Keep the `k` sites with the lowest ids at each position; the rest can never be selected."""
    sites = sites.sort_by(
        [(name, "ascending") for name in ("site_lat", "site_lon", "site_id")]
    )
    lat = sites["site_lat"].to_numpy()
    lon = sites["site_lon"].to_numpy()
    in_first_k = np.ones(len(sites), dtype=bool)
    in_first_k[k:] = (lat[k:] != lat[:-k]) | (lon[k:] != lon[:-k])
    return sites.filter(in_first_k)


def _project_onto_faces(sites: pa.Table) -> list[np.ndarray]:
    """Return the (a, b, w) coordinates of all sites for each cube face."""
    lat, lon = (np.radians(sites[name].to_numpy()) for name in ("site_lat", "site_lon"))
    axes = {
        "x": np.cos(lat) * np.cos(lon),
        "y": np.cos(lat) * np.sin(lon),
        "z": np.sin(lat),
    }
    return [
        np.stack([axes[a], axes[b], sign * axes[w]], axis=1)
        for a, b, w, sign in cube.FACES
    ]


def _compute_candidate_mask(
    sites: np.ndarray,
    columns: list[int],
    rows: list[int],
    level: int,
    k: int,
    num_pruning_sites: int,
) -> np.ndarray:
    """Flag each (cell, site) where fewer than `k` pruning sites are nearer throughout the cell."""
    a, b, w = sites.T
    u, v = (
        cube.axis_centre(np.array(index), level)[:, None] for index in (columns, rows)
    )
    closeness = a * u + b * v + w
    pruning_sites = np.argpartition(
        -closeness, min(num_pruning_sites, len(sites)) - 1, axis=1
    )[:, :num_pruning_sites]
    nearer_counts = np.zeros(closeness.shape, dtype=int)
    batch_size = max(_COMPARISONS_PER_BATCH // closeness.size, 1)
    for batch in np.split(
        pruning_sites, range(batch_size, pruning_sites.shape[1], batch_size), axis=1
    ):
        margin = (
            np.take_along_axis(closeness, batch, axis=1)[:, :, None]
            - closeness[:, None, :]
        )
        slope = np.abs(a[batch, None] - a) + np.abs(b[batch, None] - b)
        nearer_counts += (
            margin > slope * cube.cell_half_width(level) + cube.TOLERANCE
        ).sum(axis=1)
    return nearer_counts < k
