"""Test closed syncmers against a reference implementation, and positional matching."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from geomarts.llm.hashing import to_code_points, rolling_hashes
from geomarts.llm.syncmers import Syncmers, compare_texts, fingerprint_documents
from tests.llm.samples import EDGE_CASE_TEXTS, edge_case_rows, random_text


def closed_syncmers(text, k, s):
    syncmers = []
    for start in range(len(text) - k + 1):
        smer_hashes = rolling_hashes(
            to_code_points(text[start : start + k]), s
        ).tolist()
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            syncmers.append((start, text[start : start + k]))
    return syncmers


@pytest.mark.parametrize("k, s", [(21, 6), (8, 3), (5, 4), (12, 1)])
def test_anchors_are_closed_syncmers_with_bounded_gaps(k, s):
    text = (
        random_text(150, seed=1)
        + EDGE_CASE_TEXTS[7]
        + EDGE_CASE_TEXTS[8]
        + "a" * 40
        + random_text(20, seed=1)
    )
    anchors = Syncmers(k, s).anchors(text)
    expected = closed_syncmers(text, k, s)
    assert anchors["position"].tolist() == [start for start, _ in expected]
    hash_kmer_pairs = set(zip(anchors["hash"].tolist(), (kmer for _, kmer in expected)))
    assert (
        len(hash_kmer_pairs)
        == len(set(anchors["hash"]))
        == len({kmer for _, kmer in expected})
    )
    assert max(anchors["position"][1:] - anchors["position"][:-1]) <= k - s


def test_match_returns_jaccard_similarity_of_anchors():
    left = random_text(200, 1) * 2 + random_text(50, 2)
    right = random_text(80, 3) + random_text(200, 1)
    syncmers = Syncmers()
    left_counts, right_counts = (
        Counter(kmer for _, kmer in closed_syncmers(t, 21, 6)) for t in (left, right)
    )
    similarity, _ = syncmers.match(syncmers.anchors(left), syncmers.anchors(right))
    assert (
        similarity
        == (left_counts & right_counts).total() / (left_counts | right_counts).total()
    )


def test_match_locates_reordered_passages():
    first = random_text(80, seed=1)
    second = random_text(60, seed=2)
    syncmers = Syncmers()
    left = f"{first} {random_text(40, seed=3)} {second}"
    right = f"{random_text(9, seed=4)}|{second}|{first}"
    _, spans = syncmers.match(syncmers.anchors(left), syncmers.anchors(right))
    assert len(spans) == 2
    for (left_start, right_start, length), passage in zip(spans, (first, second)):
        assert (
            left[left_start : left_start + length]
            == right[right_start : right_start + length]
        )
        assert (
            left[left_start : left_start + length] in passage
            and length >= len(passage) - 30
        )


def test_edge_case_rows_match_themselves_but_not_unrelated_text(odd_docs):
    docs_df = odd_docs.withColumns(
        {"same": F.col("text"), "other": F.lit(random_text(50, seed=9))}
    )
    results = fingerprint_documents(
        compare_texts(docs_df, "text", ["same", "other"])
    ).collect()
    assert len(results) == len(edge_case_rows())
    for row in results:
        self_match, other_match = row.matches
        assert (self_match.fingerprint, self_match.likeness) == (row.fingerprint, 1.0)
        assert (other_match.likeness, other_match.spans) == (0.0, [])
        assert all(
            span.start + span.length <= len(row.text) for span in self_match.spans
        )
        assert 12 * len(row.anchors) == len(row.fingerprint) and bool(
            row.anchors
        ) == bool(row.text)
    assert compare_texts(docs_df.limit(0), "text", ["other"]).collect() == []
