"""Match messages to their replies, regardless of arrival order."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geomarts.functions.clock import day_of, interval, seconds_between
from geomarts.functions.events import is_direct_message, with_actor_and_time
from geomarts.marts.suggestions import PAIR_COLUMNS, canonical_pair
from geomarts.operators.ordered import SlicedWindow
from geomarts.sources.schemas import DATE, DOUBLE, LONG, TIME, columns
from geomarts.sources.scratch import materialize
from geomarts.sources.tables import Table
from geomarts.streaming.source import StageStream

MAX_REPLY_DELAY = timedelta(hours=1)

_MESSAGE_SCHEMA = columns(
    event_id=LONG, message_from=LONG, message_to=LONG, ts=TIME, day=DATE
)


def replies_table(spark: SparkSession, path: str) -> Table:
    """Return the table of messages and their replies, partitioned by UTC send date."""
    schema = columns(_MESSAGE_SCHEMA, reply_event_id=LONG, reply_seconds=DOUBLE)
    return Table(spark, path, schema, ("event_id",), "day")


def with_replies(
    messages: DataFrame, longest_wait: timedelta = MAX_REPLY_DELAY
) -> DataFrame:
    """Match each message to its earliest reply, considering `messages` and any existing match.

    A reply is sent in the opposite direction, strictly later and within `longest_wait`. Each
    message is exploded into a question row for its own direction and an answer row for the
    opposite one. A window in descending time order then gives each question the nearest later
    answer, which avoids a self-join per conversation.
    """

    def build_role(asker_column: str, responder_column: str, is_answer: bool) -> Column:
        participants = F.col(asker_column).alias("asker"), F.col(
            responder_column
        ).alias("asked")
        return F.struct(*participants, F.lit(is_answer).alias("is_answer"))

    roles = build_role("message_from", "message_to", False), build_role(
        "message_to", "message_from", True
    )
    desc_window = SlicedWindow(
        ["asker", "asked"], [F.desc("ts"), "is_answer", F.desc("event_id")]
    )
    answer = F.when(F.col("is_answer"), F.struct("ts", "event_id"))
    with_next_answer = desc_window.latest(
        messages.select("*", F.inline(F.array(*roles))), "next", answer
    )

    candidate_reply = F.struct(
        seconds_between("ts", "next.ts").alias("reply_seconds"),
        F.col("next.event_id").alias("reply_event_id"),
    )
    earliest_reply = F.least(
        F.when(
            F.col("next.ts") <= F.col("ts") + interval(longest_wait), candidate_reply
        ),
        F.when(
            F.col("reply_event_id").isNotNull(),
            F.struct("reply_seconds", "reply_event_id"),
        ),
    )
    matched = with_next_answer.filter(~F.col("is_answer")).withColumn(
        "reply", earliest_reply
    )
    return matched.select(*_MESSAGE_SCHEMA.names, "reply.*")


def stream_message_replies(
    stream: StageStream, output_path: str, longest_wait: timedelta = MAX_REPLY_DELAY
) -> StreamingQuery:
    """Upsert each message with its reply ID and reply delay, both null until a reply arrives.

    Each micro-batch is matched only against stored messages from the same conversations, on days
    within `longest_wait` of its messages.
    """
    table = replies_table(stream.spark, output_path)
    table.create_if_absent()
    messages = (
        with_actor_and_time(stream.rows().filter(is_direct_message()))
        .select("event_id", "event.message_from", "event.message_to", "ts")
        .dropna(subset="ts")
        .withColumn("day", day_of("ts"))
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        pair = canonical_pair("message_from", "message_to")
        max_delay = interval(longest_wait)
        days = F.sequence(
            day_of(F.col("ts") - max_delay), day_of(F.col("ts") + max_delay)
        )
        affected_keys = materialize(
            batch_df.select(*pair, F.explode(days).alias("day")).distinct()
        )
        candidates = table.read(table.partitions_of(affected_keys))
        existing = materialize(
            candidates.select("*", *pair)
            .join(affected_keys, [*PAIR_COLUMNS, "day"], "left_semi")
            .drop(*PAIR_COLUMNS)
        )
        new_messages = batch_df.distinct().join(existing, "event_id", "left_anti")
        matched = with_replies(
            existing.unionByName(new_messages, allowMissingColumns=True), longest_wait
        )
        table.apply(table.differences(existing, matched))

    return stream.start(messages, process_batch)
