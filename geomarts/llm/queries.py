"""Queries that run the corpus operators with production settings on a data directory.

Tokenizer files are loaded from the directory set by `TOKENIZER_DIR`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.llm import chat, curve_search, line_dedup, packing, quality, simhash
from geomarts.llm.streaming_bpe import StreamingBpe
from geomarts.llm.tables import read_table
from geomarts.llm.token_counts import count_tokens
from geomarts.llm.vocabulary import BYTE_BPE, WORD_BPE, tokenizer_file

TOKEN_LIMIT = 512
QUERY_ID_MODULUS = 20


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each chunk's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    chunks = packing.pack_documents(docs, tokenizer_file(BYTE_BPE))
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return (
        StreamingBpe(tokenizer_file(WORD_BPE))
        .encode_and_decode(docs)
        .selectExpr(
            "doc_id",
            "length(ids) div 4 AS n_tokens",
            "sha2(ids, 256) AS ids_sha256",
            "sha2(decoded, 256) AS decoded_sha256",
        )
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_file(BYTE_BPE)
    )
    return counts.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained without the held-out third."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = quality.train_quality_model(docs, labels.filter(~quality.is_held_out()))
    return quality.score_quality(docs, model).select(
        "doc_id",
        quality.is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= quality.MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing exact and near-duplicate lines corpus-wide."""
    return line_dedup.dedup_lines(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each with an id divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    return curve_search.find_nearest_neighbours(vectors, queries)


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as text, ids and masks, once with each participant as the assistant."""
    dialogues = chat.rotate_perspectives(read_table(spark, data_dir, "conversations"))
    rendered = chat.render_dialogues(dialogues, tokenizer_file(BYTE_BPE))
    return rendered.withColumn("n_turns", F.size("messages")).drop("messages")
