"""Global prefix sums that avoid the single-task bottleneck of an unpartitioned window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomarts.sources.scratch import materialize


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[str], weight: Column, output_col: str
) -> DataFrame:
    """Add `output_col`, the sum of `weight` over all preceding rows when sorted by `order_by`.

    With a weight of one, this is the zero-based rank. Rows are range-partitioned and materialized
    so that retries and later reads see the same partitions. Each partition is summed independently,
    and only the partition totals are broadcast. Tied rows land in the same partition, so `order_by`
    should identify rows uniquely.
    """
    partitioned = df.withColumn("_weight", weight.cast("long")).repartitionByRange(
        *order_by
    )
    materialized = materialize(
        partitioned.sortWithinPartitions(*order_by).withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )

    def sum_preceding(window) -> Column:
        return F.sum("_weight").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("_weight")

    totals = materialized.groupBy("_range").agg(F.sum("_weight").alias("_weight"))
    offsets = totals.select(
        "_range", sum_preceding(Window.orderBy("_range")).alias("_start")
    )
    local_sum = sum_preceding(Window.partitionBy("_range").orderBy("_row"))
    return materialized.join(F.broadcast(offsets), "_range").select(
        *df.columns, (F.col("_start") + local_sum).alias(output_col)
    )
