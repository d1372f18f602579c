"""Skew-resistant ordered windows that avoid shuffling all rows of a key to one task.

`Window.partitionBy(user)` sorts a user's whole history in one task, which is infeasible for a hot
key such as a service account with a third of all events. This module splits each history into
slices that are processed independently. Only the slices' boundary rows are then shuffled to one
task, to carry state forward from earlier slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

ROWS_PER_SLICE = 32_768


def _cumulative_window(
    window: WindowSpec, until: int = Window.currentRow
) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, until)


def with_slice_id(
    rows: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort the rows and assign an ID to each consecutive slice of at most `ROWS_PER_SLICE` rows.

    `order` must have no ties, so that a retried task assigns the same IDs.
    """
    slice_id = F.expr(f"monotonically_increasing_id() DIV {ROWS_PER_SLICE}")
    return rows.orderBy(*order).withColumn(output_col, slice_id)


@dataclass(frozen=True, eq=False)
class SlicedWindow:
    """A window partitioned by `keys` and sorted by `order`, which must have no ties.

    `slice` must never evaluate to null and must split the ordering into contiguous ranges. If it is
    omitted, rows are sorted and sliced by row count, which costs an extra shuffle but bounds the
    slice size regardless of the data distribution.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    slice: Column | None = None

    def previous(self, rows: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the previous row's value (lag), or null for a key's first row."""
        sliced = self._with_edges(rows.withColumn("_value", value))
        lagged = sliced.withColumn("_before", F.lag("_value").over(self._within))
        cross_slice_lag = F.lag("_value").over(self._across)
        previous_value = F.when(F.col("_opens"), cross_slice_lag).otherwise(
            F.col("_before")
        )
        return lagged.select(*rows.columns, previous_value.alias(output_col))

    def latest(self, rows: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the last non-null value up to and including each row (forward fill)."""
        return self._running(
            rows, output_col, value, lambda column: F.last(column, True), F.coalesce
        )

    def row_number(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number within each key."""
        return self._running(
            rows, output_col, F.lit(1), F.sum, lambda a, b: a + F.zeroifnull(b)
        )

    def run_number(self, rows: DataFrame, output_col: str, value_col: str) -> DataFrame:
        """Add a 1-based ID for each run of consecutive rows with the same non-null `value_col`."""

        def flag_changes(window: WindowSpec) -> Column:
            return (~F.col(value_col).eqNullSafe(F.lag(value_col).over(window))).cast(
                "long"
            )

        is_slice_start = F.col("_opens")
        runs_started = F.when(is_slice_start, flag_changes(self._across)).otherwise(
            F.col("_inside")
        )
        return (
            self._with_edges(rows)
            .withColumn(
                "_change",
                F.when(is_slice_start, 0).otherwise(flag_changes(self._within)),
            )
            .withColumn(
                "_inside", F.sum("_change").over(_cumulative_window(self._within))
            )
            .withColumn("_begun", runs_started)
            .withColumn(
                "_opening",
                F.when(
                    is_slice_start,
                    F.sum("_begun").over(_cumulative_window(self._across)),
                ),
            )
            .select(
                *rows.columns,
                (self._shared("_opening") + F.col("_inside")).alias(output_col),
            )
        )

    def _running(
        self,
        rows: DataFrame,
        output_col: str,
        value: Column,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Compute a running aggregate per slice and combine it with that of all earlier slices."""
        is_slice_end = F.col("_closes")
        slice_agg = F.col("_inside")
        preceding_agg = aggregate(F.when(is_slice_end, slice_agg)).over(
            _cumulative_window(self._across, until=-1)
        )
        return (
            self._with_edges(rows.withColumn("_value", value))
            .withColumn(
                "_inside",
                aggregate(F.col("_value")).over(_cumulative_window(self._within)),
            )
            .withColumn("_earlier", F.when(is_slice_end, preceding_agg))
            .select(
                *rows.columns,
                combine(slice_agg, self._shared("_earlier")).alias(output_col),
            )
        )

    def _with_edges(self, rows: DataFrame) -> DataFrame:
        boundary_flags = {
            "_opens": F.lag("_slice").over(self._within).isNull(),
            "_closes": F.lead("_slice").over(self._within).isNull(),
        }
        interior_slice_id = F.when(
            ~F.col("_opens") & ~F.col("_closes"), F.col("_slice")
        )
        return (
            self._with_slice(rows)
            .withColumns(boundary_flags)
            .withColumn("_lane", interior_slice_id)
        )

    def _with_slice(self, rows: DataFrame) -> DataFrame:
        if self.slice is not None:
            return rows.withColumn("_slice", self.slice)
        return with_slice_id(rows, [*self.keys, *self.order], "_slice")

    @property
    def _within(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)

    @property
    def _across(self) -> WindowSpec:
        """Window with a key's boundary rows (null `_lane`) in one partition, the rest by slice."""
        return Window.partitionBy(*self.keys, "_lane").orderBy(*self.order)

    def _shared(self, column: str) -> Column:
        """Propagate a slice's single non-null value of `column` to all its rows."""
        return F.first(column, True).over(Window.partitionBy(*self.keys, "_slice"))


def user_timeline_window() -> SlicedWindow:
    """Return a window per `user_id`, ordered by `ts` and `event_id`, that tolerates `ts` skew."""
    return SlicedWindow(["user_id"], ["ts", "event_id"])


def as_of_lookup(
    rows: DataFrame, is_probe: Column, output_col: str, value: Column
) -> DataFrame:
    """Return each probe row with the value of its user's latest fact (non-probe) row, or null.

    Rows must have `user_id`, `ts` and `event_id`. Only facts at or before the probe's timestamp
    match, and ties are broken by the highest `event_id`. Probes and facts share one window, which
    avoids the row explosion of a many-to-many join.
    """
    flagged = rows.withColumn("_probe", is_probe)
    window = SlicedWindow(["user_id"], ["ts", "_probe", "event_id"])
    filled = window.latest(flagged, output_col, F.when(~F.col("_probe"), value))
    return filled.filter("_probe").drop("_probe")
