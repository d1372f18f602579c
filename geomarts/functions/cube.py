"""Hierarchical grid on the six faces of a cube around the globe, for nearest-neighbour search.

In a face's frame, a unit vector has coordinates (a, b, w), with w along the outward normal. It
is projected to (u, v) = (a / w, b / w) in the square from -1 to 1. Of two sites, the one with the
greater `a * u + b * v + w` is nearer to that point. Because this is linear in u and v, one
subtraction determines whether a site dominates another across an entire cell.

Level 0 is a face, and each further level subdivides a cell into 8 x 8. A cell id encodes the column
in the high bits, prefixed by the face, and the row in the low bits; the prefix keeps ids unique
across levels.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.functions.geo import has_valid_coordinates_sql, unit_vector_sql

SPLIT_BITS = 3
SPLIT = 1 << SPLIT_BITS
MAX_LEVEL = 8
ROW_BITS = SPLIT_BITS * MAX_LEVEL
FIRST_FACE = 8

# A site is pruned only if it is dominated by more than this margin, well above rounding error.
TOLERANCE = 1e-14

# Per face: the axes that serve as a, b and w, and the sign of w.
FACES = (
    ("y", "z", "x", 1),
    ("y", "z", "x", -1),
    ("x", "z", "y", 1),
    ("x", "z", "y", -1),
    ("x", "y", "z", 1),
    ("x", "y", "z", -1),
)


def cell_half_width(level: int) -> float:
    """Return half the side length of a cell, in units of u and v."""
    return 1 / SPLIT**level


def axis_centre(index, level: int):
    """Return the centre u of a grid column or centre v of a grid row. Accepts arrays or Columns."""
    return (index % SPLIT**level * 2 + 1) * cell_half_width(level) - 1


def cell_centre(cell: str, level: int) -> tuple[Column, Column]:
    """Return the (u, v) centre of a cell from its id."""
    return axis_centre(F.shiftright(cell, ROW_BITS), level), axis_centre(
        F.col(cell), level
    )


def with_cube_position(df: DataFrame) -> DataFrame:
    """Add `_column` and `_row` of the leaf cell at (lat, lon); null for invalid coordinates."""
    vector = (
        f"IF(_located, {sql}, NULL) AS _{axis}"
        for axis, sql in unit_vector_sql().items()
    )
    face_cases = " ".join(
        f"WHEN {sign} * _{w} THEN {n}L" for n, (_, _, w, sign) in enumerate(FACES)
    )

    def index_sql(coordinate: int) -> str:
        axis_cases = " ".join(
            f"WHEN {n} THEN _{face[coordinate]}" for n, face in enumerate(FACES)
        )
        # Scale by slightly less than the cell count so the upper bound falls in the last cell.
        return f"floor((CASE _face {axis_cases} END / _w + 1) * {2.0 ** (ROW_BITS - 1) - 2.0**-30}D)"

    column_sql = f"shiftleft(_face + {FIRST_FACE}, {ROW_BITS}) + {index_sql(0)}"
    return (
        df.selectExpr("*", f"{has_valid_coordinates_sql()} AS _located")
        # A generator starts a new method in the generated code, which limits method size.
        .selectExpr("*", f"inline_outer(array(struct({', '.join(vector)})))")
        .selectExpr("*", "greatest(abs(_x), abs(_y), abs(_z)) AS _w")
        .selectExpr("*", f"CASE _w {face_cases} END AS _face")
        .selectExpr(*df.columns, f"{column_sql} AS _column", f"{index_sql(1)} AS _row")
    )


def cell_sql(level: int) -> str:
    """Return SQL for the id of the cell at `level` that contains `_column` and `_row`."""
    shift = SPLIT_BITS * (MAX_LEVEL - level)
    return f"(shiftleft(shiftright(_column, {shift}), {ROW_BITS}) + shiftright(_row, {shift}))"
