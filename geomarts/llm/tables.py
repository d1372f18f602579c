"""Helpers for reading corpus tables and building document keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `pages`, `embeddings` or `conversations`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_key() -> Column:
    """Return a composite key that identifies a document even if its id is null or not unique.

    Rows with equal keys are duplicates. Null struct fields compare equal in joins, and keys sort by
    id with nulls last.
    """
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def row_as_struct(docs: DataFrame) -> Column:
    """Wrap all columns in a struct to avoid name collisions with an operator's internal columns."""
    return F.struct(docs["*"])
