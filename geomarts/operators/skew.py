"""Salted joins that keep tasks balanced when join keys are skewed."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.sources.scratch import materialize

LOOKUP_ROWS_PER_PART = 100_000
PAIR_ROWS_PER_PART = 256

# Only the most frequent keys are salted, which bounds the broadcast key list. Any other key is
# joined unsalted, and holds less than 1 / _MAX_SALTED_KEYS of the rows.
_MAX_SALTED_KEYS = 20_000


def repartition_fixed(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition into a fixed number of partitions before a step with a high per-row cost.

    Adaptive execution sizes partitions by input size and would coalesce them into a few long tasks.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def is_auto_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of `rows` is within the auto-broadcast join threshold."""
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


class SkewedKeys:
    """Detect skewed keys and salt equi-joins to spread those keys across tasks.

    In a join, the rows of a skewed key are salted with a hash of their content, which is stable
    under task retries. The other side is replicated once per salt value, for these keys only.
    Detection takes one counting pass over `rows`, which is skipped as long as the other side is
    small enough for Spark to broadcast. Exact duplicates get the same salt and are left to Spark's
    adaptive skew join.
    """

    def __init__(
        self, rows: DataFrame, on: Sequence[str], rows_per_part: int | None = None
    ):
        self._counted = rows
        self._on = list(on)
        self._rows_per_part = rows_per_part or LOOKUP_ROWS_PER_PART

    def join(self, rows: DataFrame, other: DataFrame, how: str = "inner") -> DataFrame:
        """Run an inner, left, semi or anti join, assuming `rows` is skewed like the counted rows."""
        if is_auto_broadcast(other):
            return rows.join(other, self._on, how)
        rows, other, keys = self._split(rows, other)
        return rows.join(other, keys, how).drop("_part")

    def pair(self, rows: DataFrame, other: DataFrame) -> DataFrame:
        """Run a many-to-many inner join, repartitioned to use all cores."""
        rows, other, keys = self._split(rows, other)
        return (
            repartition_fixed(rows, *keys)
            .join(repartition_fixed(other, *keys), keys)
            .drop("_part")
        )

    @cached_property
    def _parts(self) -> DataFrame | None:
        salt_counts = (
            self._counted.groupBy(F.xxhash64(*self._on).alias("_key"))
            .agg(F.ceil(F.count("*") / self._rows_per_part).alias("_parts"))
            .filter(F.col("_parts") > 1)
            .orderBy(F.desc("_parts"), "_key")
            .limit(_MAX_SALTED_KEYS)
        )
        return None if salt_counts.isEmpty() else materialize(salt_counts)

    def _with_parts(self, rows: DataFrame) -> DataFrame:
        # Equal keys produce the same hash only if their data types match.
        keys = (F.col(key).cast(self._counted.schema[key].dataType) for key in self._on)
        keyed = rows.withColumn("_key", F.xxhash64(*keys))
        return keyed.join(F.broadcast(self._parts), "_key", "left").fillna(
            {"_parts": 1}
        )

    def _split(
        self, rows: DataFrame, other: DataFrame
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        if self._parts is None:
            return rows, other, self._on
        salt = F.pmod(F.xxhash64(*rows.columns), F.col("_parts"))
        all_salts = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
        return (
            self._with_parts(rows).select(*rows.columns, salt.alias("_part")),
            self._with_parts(other).select(*other.columns, all_salts.alias("_part")),
            [*self._on, "_part"],
        )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows with possibly skewed keys to a lookup table with few rows per key."""
    return SkewedKeys(rows, on).join(rows, lookup, how)


def size_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    max_broadcast_rows: int,
) -> DataFrame:
    """Run a `lookup_join`, broadcasting a narrow materialized table of up to `max_broadcast_rows`.

    The join always shuffles if broadcasts are disabled in the session.
    """
    broadcast_enabled = rows.sparkSession._jconf.autoBroadcastJoinThreshold() >= 0
    if is_auto_broadcast(lookup) or (
        broadcast_enabled and lookup.count() <= max_broadcast_rows
    ):
        return rows.join(F.broadcast(lookup), list(on), how)
    return lookup_join(rows, lookup, on, how)


def many_to_many_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Run a many-to-many join, spreading the matches of skewed keys across tasks."""
    return SkewedKeys(rows, on, PAIR_ROWS_PER_PART).pair(rows, other)


def split_by_key_count(
    rows: DataFrame, key: str, max_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split materialized rows into (`key` is null or has at most `max_count` rows, the rest)."""
    frequent_keys = materialize(
        rows.groupBy(key).count().filter(F.col("count") > max_count).select(key)
    )
    skewed_keys = SkewedKeys(rows, [key])
    return skewed_keys.join(rows, frequent_keys, "left_anti"), skewed_keys.join(
        rows, frequent_keys, "left_semi"
    )


def lookup_pair_attributes(
    pairs: DataFrame, lookup: DataFrame, pair_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join both sides of each pair to the first column of `lookup` and add its other columns.

    Each column is added twice, as `left_<name>` and `right_<name>`.
    """
    joined = pairs
    for side, key in zip(("left", "right"), pair_keys):
        attributes = lookup.toDF(
            key, *(f"{side}_{name}" for name in lookup.columns[1:])
        )
        joined = SkewedKeys(pairs, [key]).join(joined, attributes, how)
    return joined
