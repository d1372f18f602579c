"""Build training examples from multi-party conversations by rotating the speaker perspective.

Each participant takes the assistant role once, with all others as named users, and loss is computed
only on that participant's turns. Every non-system turn is therefore a target exactly once.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.llm.batches import map_column
from geomarts.llm.bulk_encoding import BulkEncoder
from geomarts.llm.ordering import with_exclusive_prefix_sum
from geomarts.llm.vocabulary import Vocabulary
from geomarts.operators.skew import lookup_join
from geomarts.sources.scratch import materialize

PART_TURNS = 512
CONTEXT_TURNS = 32

# ChatML message delimiters.
OPENING, CLOSING = "<|im_start|>", "<|im_end|>"

_SPECIAL_TOKEN_START = re.compile(r"<(?=\|\w+\|>)")
_RENDERED_FIELDS = {
    "text": "string",
    "loss_spans": "array<struct<start:long,end:long>>",
    "input_ids": "array<int>",
    "loss_mask": "array<boolean>",
}


def _parts(turns: DataFrame, part_turns: int, context_turns: int) -> DataFrame:
    """Assign each turn a `part` and copy it into every later part that uses it as `context`.

    Only conversations that exceed one part are range-sorted.
    """
    turn_counts = turns.groupBy("conversation").count()
    long_ids = materialize(
        turn_counts.filter(F.col("count") > part_turns).select("conversation")
    )
    unsplit_turns = lookup_join(turns, long_ids, ["conversation"], "anti").withColumns(
        {"part": F.lit(0).cast("long"), "context": F.lit(False)}
    )
    if long_ids.isEmpty():
        return unsplit_turns

    turns_to_split = materialize(
        lookup_join(turns, long_ids, ["conversation"], "semi").distinct()
    )
    ranked = with_exclusive_prefix_sum(
        turns_to_split, ["conversation", "said"], F.lit(1), "rank"
    )
    rank_bounds = materialize(
        ranked.groupBy("conversation").agg(
            F.min("rank").alias("first"), F.max("rank").alias("last")
        )
    )
    end_rank = f"IF(said.spoken, least(rank + {context_turns}, last), last)"
    own_part, last_part = (
        F.expr(f"({rank} - first) div {part_turns}") for rank in ("rank", end_rank)
    )
    return unsplit_turns.unionByName(
        lookup_join(ranked, rank_bounds, ["conversation"])
        .withColumn("part", F.explode(F.sequence(own_part, last_part)))
        .select(*turns.columns, "part", (F.col("part") > own_part).alias("context"))
    )


def rotate_perspectives(
    turns: DataFrame,
    speaker: str = "role",
    part_turns: int = PART_TURNS,
    context_turns: int = CONTEXT_TURNS,
) -> DataFrame:
    """Return one row per `conv_id`, `part` and `speaker`, with `messages` from that perspective.

    `turns` must have `conv_id`, `turn`, `role` and `text`; the column named by `speaker` identifies
    participants. Each message has a `role`, a `name` (user messages only) and `content`. System
    turns keep their role in every perspective and do not produce one of their own. Conversations
    longer than `part_turns` are split into parts so that none has to fit in a single task, and each
    part yields one row per participant who speaks in it. Later parts start with all earlier system
    turns and the preceding `context_turns` turns, in their original order. These messages are
    flagged as `context` and do not produce a perspective either.

    Turns are ordered by `turn` (nulls last), then system turns first, then by speaker and text.
    Duplicate rows are dropped. Null text is treated as empty, a null speaker is named "unknown",
    and all turns with a null `conv_id` form one conversation. Other columns are ignored.
    """
    if part_turns < 1 or context_turns < 0:
        raise ValueError(
            "part_turns must be positive, and context_turns must not be negative"
        )

    turn_struct = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        (~F.col("role").eqNullSafe("system")).alias("spoken"),
        F.coalesce(F.col(speaker).cast("string"), F.lit("unknown")).alias("speaker"),
        F.coalesce("text", F.lit("")).alias("content"),
    )

    def to_message(turn: Column) -> Column:
        is_own = turn.speaker == F.col("speaker")
        return F.struct(
            F.when(~turn.spoken, "system")
            .when(is_own, "assistant")
            .otherwise("user")
            .alias("role"),
            F.when(turn.spoken & ~is_own, turn.speaker).alias("name"),
            turn.content.alias("content"),
            turn.context.alias("context"),
        )

    targets = F.filter("dialogue", lambda turn: turn.spoken & ~turn.context)
    speakers = F.array_distinct(targets.speaker)
    keyed_turns = turns.select(
        F.struct("conv_id").alias("conversation"), turn_struct.alias("said")
    )
    return (
        _parts(keyed_turns, part_turns, context_turns)
        .withColumn("said", F.col("said").withField("context", F.col("context")))
        .groupBy("conversation", "part")
        .agg(F.sort_array(F.collect_set("said")).alias("dialogue"))
        .withColumn("speaker", F.explode(speakers))
        .withColumn("messages", F.transform("dialogue", to_message))
        .select("conversation.conv_id", "part", "speaker", "messages")
    )


def _render_segments(messages: list[dict]) -> list[tuple[str, bool]]:
    """Render messages as ChatML segments, each paired with whether it contributes to the loss."""
    segments = []
    for message in messages:
        name = (
            ""
            if message["name"] is None
            else " name=" + "_".join(message["name"].split())
        )
        name, content = (
            _SPECIAL_TOKEN_START.sub("< ", text)
            for text in (name, message["content"] or "")
        )
        is_target = message["role"] == "assistant" and not message.get("context")
        segments += [
            (f"{OPENING}{message['role']}{name}\n", False),
            (content + CLOSING, is_target),
            ("\n", False),
        ]
    return segments


def render_dialogues(dialogues: DataFrame, tokenizer_path: str) -> DataFrame:
    """Render `messages` as ChatML `text` and `input_ids`, and add loss masks for both.

    `loss_spans` are half-open code point ranges covering each assistant message's content and
    closing delimiter; `loss_mask` flags the corresponding tokens. Segments are tokenized
    separately, so no token crosses a mask boundary. Message text that resembles a special token is
    escaped with a space after the `<`. Null `messages` produce empty text. Existing columns named
    like an output column are overwritten. Messages flagged as `context` are excluded from the loss.
    """
    encoder = dialogues.sparkSession.sparkContext.broadcast(
        BulkEncoder(Vocabulary(tokenizer_path))
    )

    def render_dialogue(messages: list[dict] | None) -> tuple:
        texts, loss_flags = zip(*(_render_segments(messages or []) or [("", False)]))
        token_ids = [encoder.value.encode(text) for text in texts]
        ends = np.cumsum(list(map(len, texts))).tolist()
        spans = [
            (end - len(text), end)
            for text, end, flag in zip(texts, ends, loss_flags)
            if flag
        ]
        mask = np.repeat(loss_flags, list(map(len, token_ids)))
        return "".join(texts), spans, np.concatenate(token_ids).astype(np.int32), mask

    def render_batch(batch: pa.Array) -> list[tuple]:
        return list(map(render_dialogue, batch.to_pylist()))

    fields = ",".join(
        f"{name}:{data_type}" for name, data_type in _RENDERED_FIELDS.items()
    )
    results = dialogues.withColumn(
        "text", map_column("messages", render_batch, f"struct<{fields}>")
    )
    return results.withColumns({name: F.col("text")[name] for name in _RENDERED_FIELDS})
