"""Test Hilbert curve keys, prefix sums and lossless sequence packing."""

import itertools
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geomarts.llm import queries
from geomarts.llm.hilbert import hilbert_keys
from geomarts.llm.ordering import with_exclusive_prefix_sum
from geomarts.llm.packing import assemble_sequences, pack_documents
from geomarts.llm.streaming_bpe import pack_ids
from geomarts.llm.tables import read_table
from geomarts.llm.vocabulary import BYTE_BPE, tokenizer_file
from geomarts.session import setting
from tests.llm.samples import sorted_tuples, edge_case_rows, random_words


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_BPE))
    return lambda text: pack_ids(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    )


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys((cells + 0.5) / 2**bits, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_prefix_sum_carries_across_range_partitions(spark):
    df = spark.range(500).select((F.col("id") * 7 % 500).alias("n"))
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        with setting(spark, "spark.sql.shuffle.partitions", "7"):
            prefix_sums = dict(
                with_exclusive_prefix_sum(df, ["n"], F.col("n"), "before").collect()
            )
    assert prefix_sums == {n: sum(range(n)) for n in range(500)}


def test_pieces_round_trip_edge_case_rows_and_fill_sequences(odd_docs, encode):
    pieces_df = pack_documents(odd_docs, tokenizer_file(BYTE_BPE), length=100)
    documents, position = [], 0
    for piece in pieces_df.orderBy("sequence_id", "offset").collect():
        assert divmod(position, 100) == (piece.sequence_id, piece.offset)
        assert 0 < piece.length == len(piece.ids) // 4 <= 100 - piece.offset
        if piece.start == 0:
            documents.append([piece.doc_id, b""])
        assert piece.start == len(documents[-1][1]) // 4
        documents[-1][1] += piece.ids
        position += piece.length
    assert sorted_tuples(documents) == sorted_tuples(
        (doc_id, encode(text)) for doc_id, text in edge_case_rows()
    )

    sequences = (
        assemble_sequences(pieces_df, length=100, pad_id=7)
        .orderBy("sequence_id")
        .collect()
    )
    expected_stream = b"".join(ids for _, ids in documents) + pack_ids(
        [7] * (-position % 100)
    )
    assert b"".join(sequence.input_ids for sequence in sequences) == expected_stream


def test_packing_clusters_documents_by_topic(table):
    rng = random.Random(0)
    topics = [random_words(40, seed) for seed in range(5)]
    docs_df = table(
        [(n, " ".join(rng.choices(topics[n % 5], k=300))) for n in range(200)]
    )
    first_pieces_df = pack_documents(docs_df, tokenizer_file(BYTE_BPE)).filter(
        "start = 0"
    )
    topic_order = [
        piece.doc_id % 5
        for piece in first_pieces_df.orderBy("sequence_id", "offset").collect()
    ]
    assert sum(
        prev == curr for prev, curr in itertools.pairwise(topic_order)
    ) > 0.85 * len(topic_order)


def test_empty_input_returns_no_sequences(table):
    assert (
        assemble_sequences(
            pack_documents(table([]), tokenizer_file(BYTE_BPE))
        ).collect()
        == []
    )


def test_query_returns_checksum_per_piece(spark, data_root, encode):
    data_dir = f"{data_root}/sf0.001"
    ids_by_doc = {
        doc.doc_id: encode(doc.text)
        for doc in read_table(spark, data_dir, "documents").collect()
    }
    pieces = queries.packed_pieces(spark, data_dir).collect()
    assert 4 * sum(piece.length for piece in pieces) == sum(
        map(len, ids_by_doc.values())
    )
    for doc_id, start, length, checksum, doc_tokens, _, offset in pieces:
        assert checksum == zlib.crc32(
            ids_by_doc[doc_id][4 * start : 4 * (start + length)]
        )
        assert 4 * doc_tokens == len(ids_by_doc[doc_id]) and offset + length <= 1024
