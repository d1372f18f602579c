"""Test that pipeline steps avoid unnecessary tokenizer loads and shuffles."""

import pickle

import pytest

from geomarts.llm import union_find
from geomarts.llm.bulk_encoding import BulkEncoder
from geomarts.llm.vocabulary import Vocabulary
from tests.costs import measured

NODES = 3_000


def test_encoder_loads_tokenizer_lazily(tokenizer_path, library):
    vocabulary = Vocabulary(tokenizer_path)
    unpickled_encoder = pickle.loads(pickle.dumps(BulkEncoder(vocabulary)))
    expected = library.encode("two words", add_special_tokens=False).ids
    assert unpickled_encoder.encode("two words").tolist() == expected
    assert "library" not in vars(vocabulary)


@pytest.mark.parametrize("is_large", [False, True])
def test_find_roots_shuffles_only_for_large_forests(
    spark, table, monkeypatch, is_large
):
    if is_large:
        monkeypatch.setattr(union_find, "MOST_BROADCAST_NODES", 100)
    forest_df = table(
        [(n, n - n % 3) for n in range(NODES) if n % 3], "node long, root long"
    )
    nodes_df = table([(n,) for n in range(NODES)], "id long")
    with measured(spark, broadcast="1") as cost:
        roots = union_find.find_roots(nodes_df, "id", forest_df, "root").collect()
    assert dict(roots) == {n: n - n % 3 for n in range(NODES)}
    assert (cost.shuffled_rows >= NODES) if is_large else (cost.shuffled_rows < 10)
