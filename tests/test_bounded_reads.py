"""Check that the data each task reads, and therefore sorts, stays bounded as the input grows."""

from pyspark.sql import functions as F

from geomarts import session
from geomarts.sources.scratch import materialize


def test_input_partitions_stay_small_despite_large_session_limit(spark, tmp_path):
    path = str(tmp_path / "large")
    max_bytes_key = "spark.sql.files.maxPartitionBytes"
    # Eight files of 8 MB each.
    wide_df = spark.range(0, 64_000, 1, 8).selectExpr(
        "rpad(string(id), 1000, '.') AS text"
    )
    wide_df.write.parquet(path, compression="uncompressed")
    original_max_bytes = spark.conf.get(max_bytes_key)
    with session.setting(spark, "spark.sql.files.openCostInBytes", str(1 << 20)):
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        try:
            partition_ids_df = materialize(
                spark.read.parquet(path).select(F.spark_partition_id().alias("id"))
            )
        finally:
            spark.conf.unset("spark.sql.files.minPartitionNum")
    assert (
        partition_ids_df.groupBy("id").count().agg(F.max("count")).first()[0] <= 32_000
    )
    assert spark.conf.get(max_bytes_key) == original_max_bytes


def test_shuffle_partitions_are_not_coalesced_into_large_tasks(spark):
    # 48 MB of incompressible data.
    text_expr = "array_join(transform(sequence(1, 16), n -> sha2(id || ' ' || n, 256)), '') AS text"
    shuffled_df = spark.range(47_000).selectExpr(text_expr).repartition("text")
    with session.setting(
        spark, "spark.sql.adaptive.coalescePartitions.parallelismFirst", "false"
    ):
        partition_ids_df = materialize(
            shuffled_df.select(F.spark_partition_id().alias("id"))
        )
    assert (
        partition_ids_df.groupBy("id").count().agg(F.max("count")).first()[0] <= 32_000
    )
