"""Tables stored as plain Parquet folders that any Spark job can read, with recoverable updates.

A full write uses Spark's overwrite mode, and the `_SUCCESS` marker signals completion. A partial
change goes through the table's journal. Concurrent writers are not supported.
"""

import json
import logging
import math
import secrets
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geomarts.operators.screening import anti_join_keys
from geomarts.operators.skew import repartition_fixed
from geomarts.session import bounded_reads, setting
from geomarts.sources.files import SharedPath
from geomarts.sources.journal import FILE_OPTIONS, TableChange, Journal
from geomarts.sources.schemas import TEXT, quoted
from geomarts.sources.scratch import materialize

_log = logging.getLogger(__name__)

# A partition with at most this many rows is written as a single file by one task.
_ROWS_PER_FILE = 1_000_000

# In writes without a shuffle, fewer rows than this do not justify an extra task and its files.
_MIN_ROWS_PER_TASK = 100_000

# A compaction task writes up to this many files concurrently before falling back to sorting.
_MAX_OPEN_FILES = 8

# Spark writes empty-string partition values under this name. These tables have no null partitions.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Config key and default for the bucket count of a `by_user` table, applied on a full write.
USER_BUCKETS = "spark.geomarts.userBuckets"
_DEFAULT_BUCKETS = "16"


class IncompleteTableError(RuntimeError):
    """The table does not exist, or its last write did not finish."""


@dataclass(frozen=True)
class Table:
    """A Parquet table with a declared schema, a unique key and at most one partition column.

    Partitions are identified by their value as a string. Set `small_partitions` only if every
    partition fits in one task regardless of input size.

    A `by_user` table has no partition column in its schema. It is hash-bucketed by `user_id` into
    folders like `bucket=3-of-16`, so reading or replacing a few users touches only their buckets.
    Each file is sorted by the `sorted_by` column so that Parquet statistics can skip row groups.

    Updating a `bulky` table shuffles neither retained nor added rows, so added rows should already
    be grouped by partition. Such updates do not merge a partition's files; use `compact` for that.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...]
    partition: str | None = None
    small_partitions: bool = False
    by_user: bool = False
    sorted_by: str = "user_id"
    bulky: bool = False

    def is_complete(self) -> bool:
        """Return whether the table exists and has no in-progress or interrupted writes."""
        return self._file("_SUCCESS").exists() and not self._journal.pending()

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. Raise if the table is incomplete."""
        if not self.is_complete():
            raise IncompleteTableError(
                f"{self.path} is absent or half-written; rerun its job"
            )
        return self._scan(partitions)

    def partitions(self) -> list[str]:
        """Return the table's partition values, sorted."""
        return sorted(self._folders())

    def buckets(self) -> int:
        """Return a `by_user` table's bucket count from its folder names, or else from the config."""
        bucket_name = next(iter(self._folders()), None)
        return (
            int(bucket_name.rpartition("-")[2])
            if bucket_name
            else self._configured_buckets()
        )

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of `rows`, sorted."""
        return sorted(self._rows_per_partition(rows))

    def in_partitions(self, partitions: Sequence[str]) -> Column:
        """Return a predicate that matches rows in the given partitions."""
        partition_values = F.from_json(
            F.lit(json.dumps(list(partitions))), "array<string>"
        )
        return F.array_contains(partition_values, self._partition_value())

    def write(self, rows: DataFrame, about: int | None = None) -> None:
        """Overwrite the whole table.

        `about` is an estimated row count. If it is given, a `by_user` table skips the shuffle
        and each task writes one file per bucket.
        """
        num_buckets = self._configured_buckets()
        self.write_grouped(
            self._arranged(rows, self.small_partitions, num_buckets, about)
        )

    def write_grouped(self, rows: DataFrame) -> None:
        """Overwrite the table with rows that match its columns and are grouped by partition."""
        # Spark deletes the old files in no particular order, so invalidate `_SUCCESS` first.
        self.withdraw()
        for change in self._journal.pending():
            change.close()
        self._save(rows, "overwrite", partitionOverwriteMode="static")
        _log.info("wrote %s", self.path)

    def withdraw(self) -> None:
        """Mark the table as incomplete until it is written again."""
        if self._file("_SUCCESS").exists():
            self._file("_SUCCESS").rename(self._file("_REPLACING"))

    def append(self, rows: DataFrame, about: int | None = None) -> None:
        """Append rows without journaling. Only safe for tables that tolerate duplicates."""
        self._save(self._arranged(rows, self.small_partitions, about=about), "append")

    def create_if_absent(self) -> None:
        """Create an empty table unless data already exists, even from an incomplete write."""
        self.recover()
        if not self.is_complete() and not SharedPath(self.spark, self.path).has_data():
            self.write(self._no_rows())

    def replace_partitions(self, partitions: Sequence[str], rows: DataFrame) -> None:
        """Overwrite the given partitions with `rows`, which may be derived from this table.

        For a `bulky` table, `rows` are not shuffled and should already be grouped by partition.
        """
        if partitions:
            self._change(rows, partitions, arranged=self.bulky)

    def compact(self, partitions: Sequence[str], target_bytes: int) -> None:
        """Compact each given partition that has more files than needed at the target file size."""
        folders = self._folders()
        if not (paths := [folders[value] for value in partitions]):
            return
        files_df = (
            self.spark.read.format("binaryFile")
            .option("basePath", self.path)
            .load(paths)
        )
        target_files = F.ceil(F.sum("length") / target_bytes).alias("needed")
        file_counts = files_df.groupBy(self._partition_value()).agg(
            target_files, F.count("*").alias("files")
        )
        if file_limits := dict(
            file_counts.filter("files > needed").drop("files").collect()
        ):
            self._change(self.read(file_limits), list(file_limits), file_limits)

    def differences(
        self, old_df: DataFrame, new_df: DataFrame, ignored_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return `old` and `new` row structs for each changed key; a missing side is null."""
        row_struct = F.struct(*self.schema.names)
        key = list(self.key)
        old, new = F.col("old"), F.col("new")
        if ignored_columns:
            old = old.dropFields(*ignored_columns)
            new = new.dropFields(*ignored_columns)
        joined_df = old_df.select(*key, row_struct.alias("old")).join(
            new_df.select(*key, row_struct.alias("new")), key, "full"
        )
        return materialize(joined_df.filter(~old.eqNullSafe(new)))

    def apply(self, diff_df: DataFrame) -> None:
        """Apply a diff by deleting its `old` rows and inserting its `new` rows."""
        deletes, inserts = (
            diff_df.dropna(subset=side).select(f"{side}.*") for side in ("old", "new")
        )
        self.update(deletes, inserts)

    def update(self, deletes: DataFrame, inserts: DataFrame | None = None) -> None:
        """Remove the existing rows in `deletes` and add `inserts`. Both are evaluated twice.

        Only partitions with deleted rows are rewritten. The others are appended to.
        """
        inserts = self._no_rows() if inserts is None else inserts
        rewritten = self.partitions_of(deletes)
        if not rewritten and inserts.isEmpty():
            return
        existing_df = self.read(rewritten if self._folder_column else None)
        retained_df = (
            anti_join_keys(existing_df, deletes, self.key) if rewritten else existing_df
        )
        self._change(
            retained_df.unionByName(self._declared(inserts)),
            rewritten,
            arranged=self.bulky,
        )

    def insert_missing(self, rows: DataFrame, partitions: Sequence[str]) -> None:
        """Idempotently insert the rows whose key is not yet in the given partitions."""
        self.recover()
        self._change(
            rows.join(self.read(partitions), list(self.key), "left_anti"), rewritten=[]
        )

    def recover(self) -> None:
        """Replay any pending journal entries left by an interrupted run."""
        for change in self._journal.pending():
            self._carry_out(change, again=True)

    def label(self) -> str:
        """Return the label set by `set_label`, or "" if the table has changed since."""
        marker = self._file("_LABEL")
        return marker.read_text() if self.is_complete() and marker.exists() else ""

    def set_label(self, label: str) -> None:
        """Record which run produced the table's current contents."""
        self._file("_LABEL").write_text(label)

    @property
    def _journal(self) -> Journal:
        return Journal(self.spark, self.path)

    @property
    def _folder_column(self) -> str | None:
        return "bucket" if self.by_user else self.partition

    def _configured_buckets(self) -> int:
        return int(self.spark.conf.get(USER_BUCKETS, _DEFAULT_BUCKETS))

    def _partition_value(self, num_buckets: int | None = None) -> Column:
        """Return an expression for a row's partition value, or "" for an unpartitioned table."""
        if self.by_user:
            count = num_buckets or self.buckets()
            return F.expr(
                f"concat(pmod(xxhash64(bigint(user_id)), {count}), '-of-{count}')"
            )
        return F.col(self.partition).cast("string") if self.partition else F.lit("")

    def _declared(self, rows: DataFrame) -> DataFrame:
        return rows.select(*map(quoted, self.schema.names))

    def _file(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/{name}")

    def _folders(self) -> dict[str, str]:
        """Map each existing partition value to its folder path."""
        prefix, folders = f"{self._folder_column}=", {}
        for name in SharedPath(self.spark, self.path).names():
            if name.startswith(prefix):
                value = unquote(name.removeprefix(prefix))
                folders["" if value == _HIVE_DEFAULT_PARTITION else value] = (
                    f"{self.path}/{name}"
                )
        return folders

    def _scan(self, partitions: Iterable[str] | None) -> DataFrame:
        """Read without a completeness check, listing files only in the requested partitions."""
        paths = [self.path]
        if partitions is not None:
            folders = self._folders()
            paths = [folders[value] for value in partitions if value in folders]
            if not paths:
                return self._no_rows()
        rows = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        if self.partition and self.schema[self.partition].dataType == TEXT:
            rows = rows.withColumn(
                self.partition, F.coalesce(self.partition, F.lit(""))
            )
        return self._declared(rows)

    def _no_rows(self) -> DataFrame:
        null_columns = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        )
        return self.spark.range(0).select(*null_columns)

    def _rows_per_partition(self, rows: DataFrame) -> dict[str, int]:
        """Count rows per partition. Only one small row per partition is collected to the driver."""
        return dict(rows.groupBy(self._partition_value()).count().collect())

    def _arranged(
        self,
        rows: DataFrame,
        small_partitions: bool,
        num_buckets: int | None = None,
        about: int | None = None,
    ) -> DataFrame:
        """Distribute rows to write few files per partition, splitting any too large for one task."""
        rows = self._declared(rows)
        column = self._folder_column
        if not column:
            return rows
        if self.by_user:
            rows = rows.withColumn(column, self._partition_value(num_buckets))
        if self.by_user and about is not None:
            parallelism = min(
                self.spark.sparkContext.defaultParallelism, about // _MIN_ROWS_PER_TASK
            )
            rows = rows.coalesce(max(math.ceil(about / _ROWS_PER_FILE), parallelism, 1))
        else:
            rows = (
                repartition_fixed(rows, column)
                if small_partitions
                else rows.hint("rebalance", column)
            )
        return (
            rows.sortWithinPartitions(column, self.sorted_by) if self.by_user else rows
        )

    def _dealt_to_files(
        self, rows: DataFrame, file_limits: Mapping[str, int]
    ) -> DataFrame:
        """Repartition into one task per output file, within each partition's file limit."""
        limits_map = F.from_json(F.lit(json.dumps(file_limits)), "map<string,long>")
        file_index = F.pmod(F.xxhash64(*self.key), limits_map[self._partition_value()])
        return rows.repartition(sum(file_limits.values()), self.partition, file_index)

    def _save(self, rows: DataFrame, mode: str, **options: str) -> None:
        options["mapreduce.fileoutputcommitter.marksuccessfuljobs"] = "true"
        writer = rows.write.options(**FILE_OPTIONS, **options)
        with bounded_reads(self.spark):
            writer.parquet(self.path, mode, partitionBy=self._folder_column)

    def _change(
        self,
        rows: DataFrame,
        rewritten: Sequence[str],
        file_limits: Mapping[str, int] | None = None,
        arranged: bool = False,
    ) -> None:
        """Journal a change, then apply it. Set `arranged` if rows are already grouped by partition."""
        folder = self._journal.save(self._declared(rows), rewritten, file_limits or {})
        self._carry_out(TableChange(folder), again=False, arranged=arranged)
        folder.remove()

    def _carry_out(
        self, change: TableChange, again: bool, arranged: bool = False
    ) -> None:
        rows = change.rows(self.spark, self.schema)
        if self._file("_LABEL").exists():
            self.set_label("")
        if file_limits := change.files():
            repartitioned_df = self._dealt_to_files(rows, file_limits)
            options = {"partitionOverwriteMode": "dynamic", "maxRecordsPerFile": "0"}
            with setting(
                self.spark,
                "spark.sql.maxConcurrentOutputFileWriters",
                str(_MAX_OPEN_FILES),
            ):
                self._save(repartitioned_df, "overwrite", **options)
        elif self._folder_column:
            self._change_partitions(rows, change.rewritten(), again, arranged)
        else:
            self._save(rows, "overwrite")
        change.close()
        _log.info("%s %s", "recovered" if again else "changed", self.path)

    def _change_partitions(
        self, rows: DataFrame, rewritten: Sequence[str], again: bool, arranged: bool
    ) -> None:
        row_counts = self._rows_per_partition(rows)
        small_partitions = max(row_counts.values(), default=0) <= _ROWS_PER_FILE

        def prepare_for_write(df: DataFrame) -> DataFrame:
            return df if arranged else self._arranged(df, small_partitions)

        if any(value in row_counts for value in rewritten):
            overwrite_df = prepare_for_write(rows.filter(self.in_partitions(rewritten)))
            self._save(overwrite_df, "overwrite", partitionOverwriteMode="dynamic")

        # Dynamic overwrite skips partitions with no incoming rows, so truncate those explicitly.
        folders = self._folders()
        for value in rewritten:
            if value not in row_counts and value in folders:
                empty_df = self._no_rows().drop(self._folder_column)
                empty_df.write.parquet(folders[value], "overwrite")

        if append_partitions := sorted(set(row_counts) - set(rewritten)):
            append_df = rows.filter(self.in_partitions(append_partitions))
            if again:
                append_df = append_df.join(
                    self._scan(append_partitions), list(self.key), "left_anti"
                )
            # With the default attempt id, Hadoop would also commit a killed job's leftover output.
            options = {
                "mapreduce.job.application.attempt.id": str(secrets.randbits(30) + 1)
            }
            self._save(prepare_for_write(append_df), "append", **options)
