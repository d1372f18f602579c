"""Streaming file source for the staging directory."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from geomarts.sources import schemas
from geomarts.sources.files import SharedPath
from geomarts.sources.inputs import check_schema
from geomarts.sources.scratch import COMPACT_CODEC, new_scratch_path, scratch_scope


@dataclass(frozen=True)
class StageStream:
    """A stream's source path, checkpoint location and trigger settings.

    With an `interval` such as "5 minutes", the query keeps running on a processing-time trigger.
    Without one, it processes the files that have arrived since its last run and stops.
    """

    spark: SparkSession
    stage_path: str
    checkpoint_path: str
    files_per_batch: int | None = None
    interval: str | None = None

    def rows(self) -> DataFrame:
        """Read the staged files as a streaming DataFrame with the declared schema."""
        if SharedPath(self.spark, self.stage_path).has_data():
            check_schema(self.spark, self.stage_path, schemas.STAGE_SCHEMA)
        # By default Spark skips files that are a week older than the newest one it has seen.
        reader = self.spark.readStream.schema(schemas.STAGE_SCHEMA).option(
            "maxFileAge", "36500d"
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.stage_path)

    def start(
        self, df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that calls `process_batch` with each micro-batch of `df` and its batch ID.

        `df` must be derived from `rows()`.
        """

        def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
            # Materialize the batch so it can be read repeatedly, using the caller's session
            # configuration instead of the stream's.
            with scratch_scope(self.spark):
                path = new_scratch_path(self.spark, "batch")
                batch_df.write.parquet(path, compression=COMPACT_CODEC)
                process_batch(
                    self.spark.read.schema(batch_df.schema).parquet(path), batch_id
                )

        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = df.writeStream.foreachBatch(materialize_and_process).trigger(
            **trigger_options
        )
        return writer.start(checkpointLocation=self.checkpoint_path)
