"""Pack documents into training sequences, keeping related documents together.

Each document's token counts are feature-hashed into a vector and projected to a few dimensions.
Documents are range-sorted by the Hilbert key of that point, concatenated, and split into sequences
of `length` tokens. Only the last sequence of the corpus is padded.

Token ids are serialized as little-endian unsigned 32-bit integers.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.llm.batches import map_rows
from geomarts.llm.bulk_encoding import BulkEncoder
from geomarts.llm.hashing import mix64
from geomarts.llm.hilbert import hilbert_keys
from geomarts.llm.ordering import with_exclusive_prefix_sum
from geomarts.llm.vocabulary import Vocabulary
from geomarts.sources.scratch import materialize

SEQUENCE_LENGTH = 1024

_VECTOR_BUCKETS = 1024


def compute_curve_keys(
    documents: list[np.ndarray], dimensions: int, seed: int
) -> np.ndarray:
    """Compute a Hilbert key from each document's token ids. Identical documents get equal keys."""
    projection = np.random.default_rng(seed).integers(
        -127, 128, (dimensions, _VECTOR_BUCKETS)
    )
    max_id = max(ids.max() for ids in documents)
    bucket_by_id = (
        mix64(np.arange(max_id + 1, dtype=np.uint64)) % _VECTOR_BUCKETS
    ).astype(np.intp)
    # Square roots stop frequent tokens from dominating. Integer sums are order-independent.
    histograms = (
        np.bincount(bucket_by_id[ids], minlength=_VECTOR_BUCKETS) for ids in documents
    )
    points = np.array(
        [projection @ (16 * np.sqrt(counts)).astype(np.int64) for counts in histograms],
        float,
    )
    directions = points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)
    return hilbert_keys((directions + 1) / 2)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
    dimensions: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each document, append `end_id` and split it across sequences of `length` tokens.

    Returns one row per chunk, with its `doc_id`, its `start` and `length` within the document's
    `doc_tokens` tokens, its `sequence_id` and `offset` in that sequence, and its token `ids`.
    Sequences are numbered from 0 in curve order, and documents with equal keys are ordered by id.

    Null or empty text produces only `end_id`. Every row is packed, including duplicates and rows
    with a null id; columns other than `doc_id` and `text` are ignored. Texts are tokenized once.
    Only keys and sizes are sorted, and token ids are shuffled once, to join with their positions.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(
        BulkEncoder(Vocabulary(tokenizer_path))
    )
    end_token = np.array([end_id], "<u4")

    def tokenize(batch: pa.RecordBatch) -> tuple:
        texts = batch["text"].to_pylist()
        encoded = [
            np.concatenate([encoder.value.encode(text or ""), end_token])
            for text in texts
        ]
        keys = compute_curve_keys(encoded, dimensions, seed)
        return (
            batch["doc_id"],
            keys,
            list(map(len, encoded)),
            [ids.tobytes() for ids in encoded],
        )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    tokenized = map_rows(
        texts, tokenize, "doc_id long, key long, doc_tokens long, ids binary"
    )
    materialized = materialize(
        tokenized.withColumn("row", F.monotonically_increasing_id()), "zstd"
    )

    order_by = ["key", "doc_id", "doc_tokens", "row"]
    doc_offsets = with_exclusive_prefix_sum(
        materialized.select(order_by), order_by, F.col("doc_tokens"), "first"
    )
    positions = doc_offsets.select("row", "first").hint("shuffle_hash")

    doc_start = F.col("first")
    doc_end = F.col("first") + F.col("doc_tokens")
    sequence_ids = F.expr(
        f"sequence(first div {length}, (first + doc_tokens - 1) div {length})"
    )
    sequence_start = F.col("sequence_id") * length
    chunk_start = F.greatest(doc_start, sequence_start)
    start = chunk_start - doc_start
    size = F.least(doc_end, sequence_start + length) - chunk_start
    return (
        materialized.join(positions, "row")
        .withColumn("sequence_id", F.explode(sequence_ids))
        .select(
            "doc_id",
            start.alias("start"),
            size.alias("length"),
            "doc_tokens",
            "sequence_id",
            (chunk_start - sequence_start).alias("offset"),
            F.substring(
                "ids", (4 * start + 1).cast("int"), (4 * size).cast("int")
            ).alias("ids"),
        )
    )


def assemble_sequences(
    chunks: DataFrame, length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Assemble document chunks into one training row per `sequence_id`.

    Each row has `input_ids` padded to `length`, the unpadded token count `n_tokens`, and the
    `doc_ids` and `offsets` of its chunks for masking cross-document attention.
    """
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            F.rpad(token_ids, 4 * length, F.lit(pad_id.to_bytes(4, "little"))).alias(
                "input_ids"
            ),
            "n_tokens",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
