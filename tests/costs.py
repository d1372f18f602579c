"""Collect shuffle metrics for Spark jobs from an event log in scratch space."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.session import setting
from geomarts.sources import schemas
from geomarts.sources.scratch import new_scratch_path
from tests.support import create_df, message


@dataclass
class Cost:
    shuffled_rows: int = 0
    shuffled_bytes: int = 0


@contextmanager
def measured(spark: SparkSession, broadcast: str = "-1") -> Iterator[Cost]:
    """Yield shuffle write metrics that are populated when the block exits.

    Automatic broadcast joins are disabled by default to simulate large tables.
    """
    jvm = spark._jvm
    sc = spark._jsc.sc()
    cost = Cost()
    log_dir = Path(new_scratch_path(spark, "events"))
    log_dir.mkdir()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        with setting(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast):
            yield cost
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (log_dir / "log").read_bytes().splitlines()):
        if write_metrics := event.get("Task Metrics", {}).get("Shuffle Write Metrics"):
            cost.shuffled_rows += write_metrics["Shuffle Records Written"]
            cost.shuffled_bytes += write_metrics["Shuffle Bytes Written"]


LETTERS, _DIGESTS = 2_000, 16
BODY_BYTES = LETTERS * _DIGESTS * 64


def make_large_messages(spark: SparkSession) -> DataFrame:
    """Generate one day of messages from 100 users, with bodies totalling `BODY_BYTES` if shuffled."""
    body_expr = f"array_join(transform(sequence(1, {_DIGESTS}), n -> sha2(id || ' ' || n, 256)), '')"
    event = (
        F.col("event")
        .withField("message", F.expr(body_expr))
        .withField("message_from", F.col("id") % 100)
        .withField("message_ts", F.format_string("2025-01-01 12:00:00.%04d", "id"))
    )
    template = create_df(
        spark, [message(0, None, "2025-01-01 12:00:00")], schemas.STAGE_SCHEMA
    )
    replicated = template.withColumn(
        "id", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(LETTERS)))
    )
    return replicated.withColumns({"event_id": -F.col("id"), "event": event}).drop("id")
