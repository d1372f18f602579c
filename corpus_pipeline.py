"""Pipeline from raw documents to packed training sequences, built on `geomarts.llm` operators.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the corpus tables, and
processes the full output of the previous stage. All but the last return the columns of `docs`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.llm import line_dedup, packing, quality, simhash
from geomarts.llm.line_signatures import MinHash
from geomarts.llm.tables import read_table
from geomarts.llm.vocabulary import BYTE_BPE, tokenizer_file
from geomarts.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the `labels` table and drop the documents it rejects.

    Texts without words are always kept. If there are no labels, all documents are kept.
    """
    labels = read_table(spark, sf_dir, "labels").filter(~quality.is_held_out())
    return quality.filter_by_quality(docs, quality.train_quality_model(docs, labels))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and recompute `n_chars`.

    Documents that lose all non-blank lines are dropped. Null and blank texts are left unchanged.
    """
    # One driver submits all stages, so driver memory is a tighter constraint than executor time.
    deduplicated = line_dedup.drop_duplicate_lines(docs, MinHash(quick_first=False))
    return deduplicated.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each SimHash group. Texts without words form one group."""
    return simhash.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed document chunks with their token ids, token checksum and position.

    Use `packing.assemble_sequences` to build padded rows. A null text yields only the end token.
    """
    chunks = packing.pack_documents(docs, tokenizer_file(BYTE_BPE))
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
