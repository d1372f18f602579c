"""A grid of near-square cells that turns a distance join into an equi-join."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.functions.geo import KM_PER_DEGREE

# Buffer circles by about a centimetre so that rounding never excludes a cell they intersect.
_MARGIN_DEGREES = 1e-7


@dataclass(frozen=True)
class BandGrid:
    """A grid of latitude bands divided into cells at most `cell_km` high and wide.

    Bands have fewer cells towards the poles and wrap at the date line, so cells have about the
    same size everywhere.
    """

    cell_km: float

    def cell(self, lat: str = "lat", lon: str = "lon") -> Column:
        """Return the id of the cell that contains a position. Coordinates must be valid."""
        band = self._band(lat)
        num_cells = self._cells_in(band)
        return F.expr(self._number(band, self._place(lon, num_cells), num_cells))

    def covering(
        self,
        circles: DataFrame,
        radius_km: Column | float,
        lat: str = "lat",
        lon: str = "lon",
    ) -> DataFrame:
        """Explode each row into one row per `cell` that its circle may intersect."""
        excludes_pole = f"abs({lat}) + _reach < 90"
        half_width = (
            f"degrees(asin(least(sin(radians(_reach)) / cos(radians({lat})), 1)))"
        )
        south = self._band(f"{lat} - _reach")
        north = self._band(f"{lat} + _reach")
        west, east = (self._place(f"{lon} {sign} _sideways", "_width") for sign in "-+")
        clamped_east = f"least({east}, {west} + _width - 1)"
        return (
            circles.withColumn(
                "_reach", F.lit(radius_km / KM_PER_DEGREE + _MARGIN_DEGREES)
            )
            .selectExpr("*", f"IF({excludes_pole}, {half_width}, 180) AS _sideways")
            .selectExpr("*", f"explode(sequence({south}, {north})) AS _band")
            .selectExpr("*", f"{self._cells_in('_band')} AS _width")
            .selectExpr("*", f"explode(sequence({west}, {clamped_east})) AS _at")
            .selectExpr(
                *circles.columns, f"{self._number('_band', '_at', '_width')} AS cell"
            )
        )

    @property
    def _bands(self) -> int:
        return math.ceil(180 * KM_PER_DEGREE / self.cell_km)

    def _band(self, lat: str) -> str:
        return f"greatest(least(floor(({lat} + 90) * {self._bands / 180}D), {self._bands - 1}), 0)"

    def _cells_in(self, band: str) -> str:
        equator_offset = f"greatest(abs({band} - {(self._bands - 1) / 2}D) - 0.5D, 0)"
        return f"ceil(cos({equator_offset} * {math.pi / self._bands}D) * {2 * self._bands})"

    @staticmethod
    def _place(lon: str, num_cells: str) -> str:
        return f"floor(({lon} + 180) / 360 * {num_cells})"

    def _number(self, band: str, lon_index: str, num_cells: str) -> str:
        return f"{band} * {2 * self._bands} + pmod({lon_index}, {num_cells})"
