"""Tests for compression of the copy written for each streaming micro-batch."""

import pyarrow.parquet as pq

from geomarts.streaming.source import StageStream
from tests.costs import LETTERS, make_large_messages


def test_batch_copy_is_complete_and_zstd_compressed(spark, tmp_path):
    make_large_messages(spark).coalesce(1).write.parquet(
        stage_path := str(tmp_path / "stage")
    )
    stream = StageStream(spark, stage_path, str(tmp_path / "progress"))
    footers = []

    def collect_footers(batch_df, _: int) -> None:
        footers.extend(map(pq.read_metadata, batch_df.inputFiles()))

    stream.start(stream.rows(), collect_footers).awaitTermination()
    assert sum(footer.num_rows for footer in footers) == LETTERS
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}
