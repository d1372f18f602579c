"""Bloom filter pre-filtering, to avoid shuffling wide rows that cannot match.

A Bloom filter separates the rows that may match a set of keys from those that definitely do not.
Only the candidates go on to the exact join or window. The filter has a fixed size: more keys raise
the false positive rate, which costs time but never changes a result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.operators.skew import SkewedKeys, is_auto_broadcast, lookup_join
from geomarts.session import bounded_reads
from geomarts.sources.scratch import COMPACT_CODEC, materialize

# Filter size in 64-bit words. With four million keys, the false positive rate is about 5%.
FILTER_WORDS = 1 << 19

# Maximum number of false positive ids to broadcast to make a filter's result exact.
MOST_STRANGERS = 1_000_000

# A task that counts hashes needs about twelve times their shuffle size, so its input is capped.
MAX_HASH_BYTES = 8 << 20


def truncate_hash(hash_col: Column) -> Column:
    """Truncate a hash to the low 40 bits that the filter uses, to reduce shuffle size."""
    return hash_col.bitwiseAND((1 << 40) - 1).alias("hash")


def _word(hash_col: Column) -> Column:
    return F.shiftrightunsigned(hash_col, 12) % FILTER_WORDS


def _bits(hash_col: Column) -> Column:
    first_bit, second_bit = (
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), part.bitwiseAND(63).cast("int")
        )
        for part in (hash_col, F.shiftright(hash_col, 6))
    )
    return first_bit.bitwiseOR(second_bit)


class Screen:
    """A Bloom filter over the 64-bit values in the `hash` column, built in a single pass."""

    def __init__(self, hashes: DataFrame):
        words = hashes.groupBy(_word(F.col("hash")).alias("_word"))
        with bounded_reads(hashes.sparkSession, MAX_HASH_BYTES):
            self._words = materialize(
                words.agg(F.bit_or(_bits(F.col("hash"))).alias("_bits"))
            )

    @classmethod
    def of_repeats(cls, rows: DataFrame, hash_col: Column) -> "Screen":
        """Build a filter of the duplicate hashes in `rows`. Only the hashes are shuffled."""
        return cls(rows.groupBy(truncate_hash(hash_col)).count().filter("count > 1"))

    def is_empty(self) -> bool:
        return self._words.isEmpty()

    def marked(self, rows: DataFrame, hash_col: Column, flag_name: str) -> DataFrame:
        """Add a boolean column indicating whether each row's hash may be in the filter."""
        row_hash = F.col("_hash")
        joined = rows.withColumn("_hash", hash_col).join(
            F.broadcast(self._words), _word(row_hash) == F.col("_word"), "left"
        )
        might_match = F.zeroifnull("_bits").bitwiseAND(_bits(row_hash)) == _bits(
            row_hash
        )
        return joined.withColumn(flag_name, might_match).drop("_hash", "_word", "_bits")

    def split(self, rows: DataFrame, hash_col: Column) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches. Equal hashes stay together."""
        flagged = self.marked(rows, hash_col, "_passes")
        might_match = F.col("_passes")
        return flagged.filter(might_match).drop("_passes"), flagged.filter(
            ~might_match
        ).drop("_passes")


class IdSet:
    """A materialized column of distinct ids, for filtering rows exactly without shuffling them.

    If the ids exceed Spark's broadcast threshold, a Bloom filter is broadcast instead, along with
    its false positives among the rows' ids. Rows are shuffled only if there are also too many
    false positives to broadcast.
    """

    def __init__(self, ids: DataFrame):
        self._ids = ids.select(ids[0].cast("long").alias("_id"))
        hashes = self._ids.select(F.xxhash64("_id").alias("hash"))
        self._screen = None if is_auto_broadcast(self._ids) else Screen(hashes)

    def pick(self, rows: DataFrame, fields: Sequence[str]) -> DataFrame:
        """Filter materialized rows to those where at least one of `fields` is in the id set."""
        id_exprs = {
            f"_id_{n}": F.col(field).cast("long") for n, field in enumerate(fields)
        }
        keyed = rows.withColumns(id_exprs)
        id_cols = list(id_exprs)
        if self._screen is None:
            return self._joined(keyed, id_cols).select(*rows.columns)

        input_ids = keyed.select(F.explode(F.array(*id_cols)).alias("_id")).dropna()
        candidate_ids, _ = self._screen.split(input_ids, F.xxhash64("_id"))
        false_positives = materialize(
            candidate_ids.distinct().join(self._ids, "_id", "left_anti")
        )
        if false_positives.count() > MOST_STRANGERS:
            return materialize(
                self._joined(keyed, id_cols).select(*rows.columns), COMPACT_CODEC
            )
        return self._screened(keyed, id_cols, false_positives).select(*rows.columns)

    def _joined(self, rows: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        if len(id_cols) == 1:
            return lookup_join(rows, self._ids.toDF(*id_cols), id_cols, "left_semi")
        flagged = rows
        for name in id_cols:
            flagged = SkewedKeys(rows, [name]).join(
                flagged, _listed(self._ids, name), "left"
            )
        return flagged.filter(F.coalesce(*(f"{name}_listed" for name in id_cols)))

    def _screened(
        self, rows: DataFrame, id_cols: Sequence[str], false_positives: DataFrame
    ) -> DataFrame:
        is_match = F.lit(False)
        for name in id_cols:
            rows = self._screen.marked(rows, F.xxhash64(name), f"{name}_passes")
            rows = rows.join(F.broadcast(_listed(false_positives, name)), name, "left")
            is_match |= (
                F.isnotnull(name) & F.col(f"{name}_passes") & F.isnull(f"{name}_listed")
            )
        return rows.filter(is_match)


def _listed(ids: DataFrame, name: str) -> DataFrame:
    return ids.toDF(name).withColumn(f"{name}_listed", F.lit(True))


def anti_join_keys(
    rows: DataFrame, excluded: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Anti join two materialized tables, shuffling few rows besides the excluded ones."""
    keys = excluded.select(
        *(F.col(name).cast(rows.schema[name].dataType) for name in key)
    )
    if is_auto_broadcast(keys):
        return rows.join(keys, list(key), "left_anti")
    key_hash = F.xxhash64(*key)
    candidates, unmatched = Screen(keys.select(key_hash.alias("hash"))).split(
        rows, key_hash
    )
    return candidates.join(keys, list(key), "left_anti").unionByName(unmatched)
