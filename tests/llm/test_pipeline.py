"""End-to-end pipeline tests on a corpus with injected defects and on edge-case inputs."""

import zlib

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from geomarts.llm.streaming_bpe import unpack_ids
from geomarts.llm.vocabulary import BYTE_BPE, tokenizer_file
from tests.llm.samples import random_text, random_words

LABELS_SCHEMA = "doc_id long, quality int"


def get_packed_texts(spark, data_dir, docs_df, labels_df):
    """Run the pipeline and return the text decoded from its packed sequences, keyed by doc_id."""
    docs_df.withColumn("n_chars", F.length("text").cast("long")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    ids_by_doc = {}
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_BPE))
    for piece in (
        corpus_pipeline.run(spark, str(data_dir))
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        assert piece.ids_crc32 == zlib.crc32(piece.ids)
        ids_by_doc.setdefault(piece.doc_id, []).extend(unpack_ids(piece.ids))
    return {doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()}


def test_applies_every_stage_and_preserves_clean_documents(spark, table, tmp_path):
    clean_docs = {n: random_text(120, n) for n in range(40)}
    footer = random_text(30, seed=999)
    # Inject corrupted text, an exact duplicate, a rewrapped duplicate and a repeated footer.
    dirty_docs = {n: "$$$ ".join(random_words(80, n)) for n in range(40, 60)} | {
        60: clean_docs[0],
        61: "\n".join(" ".join(random_words(120, 1)[i : i + 40]) for i in (0, 40, 80)),
        62: f"{random_text(90, 62)}\n{footer}",
        63: f"{random_text(90, 63)}\n{footer}s",
    }
    labels_df = table([(n, int(n < 40)) for n in range(20, 55)], LABELS_SCHEMA)
    texts = get_packed_texts(
        spark, tmp_path, table(list((clean_docs | dirty_docs).items())), labels_df
    )
    assert texts == clean_docs | {62: dirty_docs[62], 63: random_text(90, 63)}


def test_every_stage_handles_edge_case_rows(spark, table, odd_docs, tmp_path):
    texts = get_packed_texts(spark, tmp_path, odd_docs, table([], LABELS_SCHEMA))
    assert set(texts) == {row.doc_id for row in odd_docs.collect()} - {1, 2}


def test_empty_corpus_returns_no_pieces(spark, table, tmp_path):
    assert get_packed_texts(spark, tmp_path, table([]), table([], LABELS_SCHEMA)) == {}
