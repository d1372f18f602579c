"""Column expressions for character shingles, MinHash bands and Jaccard similarity."""

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.session import setting

# Number of shingles batched into each update of a line's minima. Does not affect the result.
_SHINGLES_PER_ROW = 16

# A line's `ceiling` is chosen so that about this many shingles rank below it in each permutation.
_SHINGLES_BELOW_THRESHOLD = 10

_MAX_RANK = 2**31 - 1


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and expressions for detecting near-duplicate lines.

    Two lines are similar if their sets of `shingle_chars`-character substrings have a Jaccard
    similarity of at least `threshold`. Characters are UTF-16 code units, and a line shorter than
    `shingle_chars` is a single shingle. A pair becomes a candidate if all `rows` values match in
    any of the `bands` bands. With the defaults, recall is 98% for pairs exactly at the threshold
    and 99.99% at a similarity of 0.9, even for short lines.

    With `quick_first`, `quick_signatures` runs first and a second pass handles any unresolved
    lines. This saves executor time at the cost of driver memory and does not change the result.
    """

    threshold: float = 0.8
    shingle_chars: int = 7
    bands: int = 10
    rows: int = 5
    quick_first: bool = True

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_chars, self.bands, self.rows) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], and all sizes must be positive"
            )

    def _last_start(self, encoded: Column) -> Column:
        return F.greatest(F.length(encoded) - (2 * self.shingle_chars - 1), F.lit(1))

    def _starts(self, encoded: Column, step: int = 1) -> Column:
        return F.sequence(F.lit(1), self._last_start(encoded), F.lit(2 * step))

    def _shingle(self, encoded: Column, start: Column) -> Column:
        return F.substring(encoded, start, F.lit(2 * self.shingle_chars))

    def _hashes(self, line: Column | str) -> Column:
        def hash_shingles(encoded: Column) -> Column:
            return F.transform(
                self._starts(encoded),
                lambda pos: F.xxhash64(self._shingle(encoded, pos)),
            )

        # Bind the encoded line through a single-element array to avoid copying it for each shingle.
        return F.transform(F.array(_encode_utf16(line)), hash_shingles)[0]

    def shingles(self, line: Column | str) -> Column:
        """Return a line's distinct shingles as 64-bit hashes."""
        return F.array_distinct(self._hashes(line))

    def with_verdicts(
        self, pairs: DataFrame, left_col: str, right_col: str
    ) -> DataFrame:
        """Replace the line columns with `alike`: whether exact similarity meets the threshold.

        The length of a shingle list is an upper bound on its distinct count. That bound decides
        most pairs, so distinct counts are computed only when the result depends on them.
        """
        diff_size = F.col("_unshared")
        size = F.col("_size")
        left_len = F.size(left_col)
        right_len = F.size(right_col)
        can_match = left_len - diff_size >= self.least_overlap(
            left_len, left_len - diff_size
        )

        def has_min_overlap(other_size: Column) -> Column:
            return size - diff_size >= self.least_overlap(size, other_size)

        is_similar = (
            F.when(size.isNull(), False)
            .when(has_min_overlap(right_len), True)
            .otherwise(has_min_overlap(F.size(F.array_distinct(right_col))))
        )
        return (
            pairs.withColumns(
                {name: self._hashes(name) for name in (left_col, right_col)}
            )
            .withColumn("_unshared", F.size(F.array_except(left_col, right_col)))
            .withColumn("_size", F.when(can_match, F.size(F.array_distinct(left_col))))
            .withColumn("alike", is_similar)
            .drop(left_col, right_col, "_unshared", "_size")
        )

    def least_overlap(self, size: Column, other_size: Column) -> Column:
        """Return the minimum overlap for two sets of these sizes to meet the threshold."""
        return (size + other_size) * (
            self.threshold / (1 + self.threshold) * (1 - 1e-12)
        )

    def signatures(self, lines: DataFrame) -> DataFrame:
        """Aggregate (`id`, `line`) rows into a count (`copies`) and band keys (`bands`) per id.

        Each minimum is taken over all shingles under a separate permutation, so bands are
        independent even for lines with few shingles. A permutation multiplies the shingle's 32-bit
        hash by an odd number, modulo 2^32. Shingles are aggregated map-side, so only the minima
        are shuffled.
        """
        minima = self._minima(lines, F.lit(_MAX_RANK))
        return minima.select("id", "copies", self._band_keys().alias("bands"))

    def quick_signatures(self, lines: DataFrame) -> DataFrame:
        """Compute the same rows as `signatures` more cheaply, leaving `bands` null for a few lines.

        Each minimum starts at an upper bound derived from the line's length, so it rarely needs
        updating, which lowers the cost. If any minimum never drops below the bound, the line must
        fall back to `signatures`. This mostly affects repetitive lines.
        """
        num_shingles = (self._last_start(F.col("units")) + 1) / 2
        rank_bound = _SHINGLES_BELOW_THRESHOLD * 2**32 / num_shingles - 2**31
        minima = self._minima(lines, F.least(rank_bound, F.lit(_MAX_RANK)).cast("int"))
        is_resolved = F.greatest(*self._minimum_names) < F.col("ceiling")
        return minima.select(
            "id", "copies", F.when(is_resolved, self._band_keys()).alias("bands")
        )

    @property
    def _minimum_names(self) -> list[str]:
        return [f"least_{permutation}" for permutation in range(self.bands * self.rows)]

    def _minima(self, lines: DataFrame, ceiling: Column) -> DataFrame:
        """Return each id's `copies`, `ceiling` and minimum per permutation, capped at `ceiling`."""
        encoded, start = F.col("units"), F.col("start")
        offsets = (
            F.least(start + 2 * n, F.col("last")) for n in range(_SHINGLES_PER_ROW)
        )
        hashes = {
            f"hash_{n}": F.hash(self._shingle(encoded, pos))
            for n, pos in enumerate(offsets)
        }

        def build_min_expr(permutation: int, name: str) -> Column:
            ranks = ", ".join(
                f"{column} * {_hash_multiplier(permutation)}" for column in hashes
            )
            return F.expr(f"min(least(ceiling, {ranks})) AS {name}")

        blocks = (
            lines.select("id", _encode_utf16("line").alias("units"))
            .withColumns(
                {"last": self._last_start(encoded), "ceiling": F.zeroifnull(ceiling)}
            )
            .withColumn("start", F.explode(self._starts(encoded, _SHINGLES_PER_ROW)))
            .withColumns(hashes)
        )
        copies = F.expr("count(*) FILTER (WHERE start = 1) AS copies")
        # Integer overflow is intentional. Expressions keep the ANSI mode their plan was built with.
        with setting(lines.sparkSession, "spark.sql.ansi.enabled", "false"):
            minima = (
                build_min_expr(i, name) for i, name in enumerate(self._minimum_names)
            )
            return blocks.groupBy("id").agg(
                copies, F.min("ceiling").alias("ceiling"), *minima
            )

    def _band_keys(self) -> Column:
        def hash_band(band: int) -> Column:
            band_columns = self._minimum_names[
                band * self.rows : (band + 1) * self.rows
            ]
            return F.xxhash64(F.lit(band), *band_columns)

        return F.array(*map(hash_band, range(self.bands)))


def _hash_multiplier(permutation: int) -> int:
    """Return a deterministic odd multiplier below 2^31 for the given permutation."""
    return (
        int.from_bytes(hashlib.sha256(str(permutation).encode()).digest()[:4], "big")
        >> 1
        | 1
    )


def _encode_utf16(line: Column | str) -> Column:
    """Encode a line as UTF-16, which unlike Spark strings can be sliced in constant time."""
    return F.encode(line, "UTF-16LE")
