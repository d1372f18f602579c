"""A single date's events and the full set of event hashes must not end up in a few large tasks."""

from datetime import date

from pyspark.sql import functions as F

from geomarts.operators import screening
from geomarts.plans.maintenance import backfill_events_city
from geomarts.session import setting


def test_hashes_are_counted_in_small_tasks(spark):
    # About 20 MB of shuffled hashes, which Spark would otherwise coalesce into one partition.
    hashes_df = spark.range(2_500_000).select(screening.truncate_hash(F.xxhash64("id")))
    partition_row_index = F.monotonically_increasing_id() % (1 << 33)
    over_limit_df = (
        hashes_df.groupBy("hash").count().filter(partition_row_index >= 1_500_000)
    )
    with (
        setting(spark, "spark.sql.shuffle.partitions", "16"),
        setting(
            spark, "spark.sql.adaptive.coalescePartitions.parallelismFirst", "false"
        ),
    ):
        assert screening.Screen(over_limit_df).is_empty()
