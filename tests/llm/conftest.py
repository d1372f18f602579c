import pytest
from tokenizers import Tokenizer

from geomarts.llm.vocabulary import BYTE_BPE, WORD_BPE, tokenizer_file
from tests.llm.samples import DOCUMENTS_SCHEMA, edge_case_rows, with_conflicting_columns


@pytest.fixture(scope="session")
def table(spark, tmp_path_factory):
    """Return a factory for Parquet-backed DataFrames, which are cheaper to rescan than lists."""

    def create_table(rows, schema=DOCUMENTS_SCHEMA):
        path = str(tmp_path_factory.mktemp("rows") / "table")
        spark.createDataFrame(rows, schema).coalesce(2).write.parquet(path)
        return spark.read.parquet(path)

    return create_table


@pytest.fixture(scope="session")
def odd_docs(table):
    return with_conflicting_columns(table(edge_case_rows()))


@pytest.fixture(scope="session", params=[BYTE_BPE, WORD_BPE])
def tokenizer_path(request):
    return tokenizer_file(request.param)


@pytest.fixture(scope="session")
def library(tokenizer_path):
    return Tokenizer.from_file(tokenizer_path)
