"""Test encoding, decoding and token counting against the `tokenizers` library."""

import hashlib
import itertools
import json
import random

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from geomarts.llm import queries
from geomarts.llm.__main__ import main
from geomarts.llm.bulk_encoding import BulkEncoder
from geomarts.llm.streaming_bpe import (
    Decoder,
    Encoder,
    StreamingBpe,
    Transducer,
    pack_ids,
    compute_required_lookahead,
)
from geomarts.llm.token_counts import (
    TokenCounter,
    count_tokens,
    find_single_token_strings,
)
from geomarts.llm.vocabulary import (
    BYTE_BPE,
    WORD_BPE,
    WordCache,
    Vocabulary,
    is_unicode_stable,
    bytes_to_token_string,
    tokenizer_file,
)
from tests.llm.samples import EDGE_CASE_TEXTS, random_text

FRAGMENTS = [
    *"ab'sl!.1 \n\tΣé\u0301\u1161\u1100🎉",
    "'re",
    "  ",
    "the",
    "<|endoftext|>",
    "<|",
    "a" * 12,
]


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def write_small_tokenizer(output_dir, merges) -> str:
    """Write a byte-level tokenizer file with only the given merges and return its path."""
    with open(tokenizer_file(BYTE_BPE), encoding="utf-8") as source:
        config = json.load(source)
    tokens = [*bytes_to_token_string(bytes(range(256))), *map("".join, merges)]
    config["model"] |= {
        "vocab": {token: n for n, token in enumerate(tokens)},
        "merges": merges,
    }
    (output_dir / "small.json").write_text(json.dumps(config | {"added_tokens": []}))
    return str(output_dir / "small.json")


@pytest.fixture(scope="session")
def machines(tokenizer_path):
    vocabulary = Vocabulary(tokenizer_path)
    return Transducer(vocabulary), TokenCounter(vocabulary), BulkEncoder(vocabulary)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    text=st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
    size=st.integers(1, 9),
)
def test_results_are_independent_of_chunk_boundaries(machines, library, text, size):
    transducer, counter, bulk_encoder = machines
    encoder = Encoder(transducer)
    decoder = Decoder(transducer)
    ids = encode_token_ids(library, text)
    encoded_chunks = [
        encoder.feed(text[i : i + size]) for i in range(0, len(text), size)
    ]
    assert b"".join(encoded_chunks) + encoder.feed("", final=True) == pack_ids(ids)
    decoded = "".join(
        decoder.feed(pack_ids([token_id])) for token_id in ids
    ) + decoder.feed(b"", final=True)
    assert decoded == library.decode(ids, skip_special_tokens=False)
    assert counter.count(text) == len(ids)
    assert bulk_encoder.encode(text).tolist() == ids


def test_unicode_stable_characters_match_reference_encoding(machines, library):
    transducer, _, bulk_encoder = machines
    text = "".join(
        f"a{char}1{char}!{char} "
        for char in map(chr, range(0x10000))
        if is_unicode_stable(char)
    )
    ids = encode_token_ids(library, text)
    assert transducer.encode(text) == pack_ids(ids)
    assert bulk_encoder.encode(text).tolist() == ids


@pytest.mark.parametrize(
    "unit",
    [random_text(500, seed=1).replace(" ", ""), "a" * 999, "=-" * 500, " " * 999],
)
def test_encodes_very_long_word_in_constant_memory(machines, library, unit):
    transducer = machines[0]
    encoder, ids = Encoder(transducer), b""
    for _ in range(6):
        ids += encoder.feed(unit)
        assert encoder.held <= transducer.window + 40
    assert ids + encoder.feed("", final=True) == pack_ids(
        encode_token_ids(library, unit * 6)
    )


def test_lookahead_covers_merge_chain_where_last_byte_determines_first_token(tmp_path):
    chain = "abcdefghijkl"
    merges = [list(pair) for pair in reversed(list(itertools.pairwise(chain)))]
    path = write_small_tokenizer(tmp_path, merges)
    tokenizer = Tokenizer.from_file(path)
    transducer = Transducer(Vocabulary(path))
    assert (
        encode_token_ids(tokenizer, chain)[0]
        != encode_token_ids(tokenizer, chain[:-1])[0]
    )
    assert transducer.lookahead == len(chain)

    rng = random.Random(0)
    word = "".join(chain[rng.randrange(3) : rng.randrange(9, 13)] for _ in range(400))
    assert transducer.encode(word) == pack_ids(encode_token_ids(tokenizer, word))


def test_required_lookahead_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="later merge"):
        compute_required_lookahead([["ab", "c"], ["a", "b"]])


def test_decoding_arbitrary_ids_matches_reference(machines, library):
    ids = random.Random(0).choices([*range(300), 49_406, 50_256, 70_000], k=2_000)
    assert machines[0].decode(pack_ids(ids)) == library.decode(
        ids, skip_special_tokens=False
    )


def test_unreachable_vocabulary_entry_is_not_counted_as_single_token(tmp_path):
    vocabulary = Vocabulary(
        write_small_tokenizer(tmp_path, [["b", "c"], ["a", "b"], ["ab", "c"]])
    )
    assert {"ab", "bc", "abc"} & find_single_token_strings(vocabulary) == {"ab", "bc"}
    assert TokenCounter(vocabulary).count("abc") == 2


def test_word_cache_stays_bounded(monkeypatch):
    monkeypatch.setattr(WordCache, "GENERATION", 10)
    cache = WordCache(len)
    assert [cache["x" * n] for n in range(200)] == list(range(200))
    assert len(cache) <= 10 and max(map(len, cache)) <= WordCache.LONGEST_WORD


def test_encodes_decodes_and_counts_edge_case_rows(odd_docs, tokenizer_path, library):
    bpe = StreamingBpe(tokenizer_path)
    rows = count_tokens(bpe.decode(bpe.encode(odd_docs)), tokenizer_path).collect()
    assert len(rows) == odd_docs.count() > len(EDGE_CASE_TEXTS)
    for row in rows:
        ids = encode_token_ids(library, row.text)
        assert (row.ids, row.n_tokens, row.key) == (pack_ids(ids), len(ids), "extra")
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert (
        count_tokens(bpe.encode_and_decode(odd_docs.limit(0)), tokenizer_path).collect()
        == []
    )


def test_query_digests_and_counts_match_reference(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    word_tokenizer, byte_tokenizer = (
        Tokenizer.from_file(tokenizer_file(name)) for name in (WORD_BPE, BYTE_BPE)
    )
    digests, counts = set(), set()
    for doc in docs:
        ids = encode_token_ids(word_tokenizer, doc["text"])
        num_tokens = len(encode_token_ids(byte_tokenizer, doc["text"]))
        contents = (
            pack_ids(ids),
            word_tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        digests.add(
            (
                doc["doc_id"],
                len(ids),
                *(hashlib.sha256(c).hexdigest() for c in contents),
            )
        )
        counts.add(
            (
                doc["doc_id"],
                len((doc["text"] or "").encode()),
                num_tokens,
                num_tokens > 512,
            )
        )
    assert set(map(tuple, queries.bpe_digests(spark, data_dir).collect())) == digests
    main(
        ["token_counts", "--data-dir", data_dir, "--output-path", f"{tmp_path}/counts"]
    )
    assert set(map(tuple, spark.read.parquet(f"{tmp_path}/counts").collect())) == counts
