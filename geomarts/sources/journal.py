"""Write-ahead journal for recovering interrupted table changes.

Spark's partition overwrite is not atomic: it deletes and renames folders one at a time. A failure
in between would lose rows, so each change first saves all of its output to the journal.
"""

import json
import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from geomarts.session import MAX_BYTES_PER_TASK, bounded_reads
from geomarts.sources.files import ManagedFolder, SharedPath
from geomarts.sources.scratch import COMPACT_CODEC

# Write options for tables and journal entries. A row group is the smallest unit a task can read.
FILE_OPTIONS = {
    "compression": COMPACT_CODEC,
    "parquet.block.size": str(MAX_BYTES_PER_TASK),
}


@dataclass(frozen=True)
class TableChange:
    """A journal entry with replacement rows for some partitions and rows to append to others."""

    folder: SharedPath

    def rows(self, spark: SparkSession, schema: StructType) -> DataFrame:
        return spark.read.schema(schema).parquet(str(self.folder / "rows"))

    def rewritten(self) -> list[str]:
        """Return the partitions to overwrite. All other partitions keep their existing rows."""
        return json.loads((self.folder / "rewritten.json").read_text())

    def files(self) -> dict[str, int]:
        """Return the maximum file count per partition; empty unless this is a compaction."""
        limits_path = self.folder / "files.json"
        return json.loads(limits_path.read_text()) if limits_path.exists() else {}

    def close(self) -> None:
        (self.folder / "pending").rename(self.folder / "closed")


class Journal:
    """A table's write-ahead journal, stored next to it in `_journal/<table name>`."""

    def __init__(self, spark: SparkSession, table_path: str):
        parent, table_name = posixpath.split(table_path.rstrip("/"))
        self._spark = spark
        self._path = posixpath.join(parent, "_journal", table_name)

    def save(
        self, df: DataFrame, rewritten: Sequence[str], file_limits: Mapping[str, int]
    ) -> ManagedFolder:
        """Save a change in a new folder. The entry is valid once its `pending` marker exists."""
        folder = ManagedFolder(self._spark, self._path, "change")
        with bounded_reads(self._spark):
            df.write.options(**FILE_OPTIONS).parquet(str(folder / "rows"))
        (folder / "rewritten.json").write_text(json.dumps(list(rewritten)))
        if file_limits:
            (folder / "files.json").write_text(json.dumps(file_limits))
        (folder / "pending").write_text("")
        return folder

    def pending(self) -> list[TableChange]:
        """Return the changes that were saved but not fully applied."""
        journal_path = SharedPath(self._spark, self._path)
        folders = (journal_path / name for name in journal_path.names())
        return [
            TableChange(folder) for folder in folders if (folder / "pending").exists()
        ]
