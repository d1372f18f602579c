"""Test SimHash grouping, vantage-point tree search and union-find against brute force."""

import random
import re

import numpy as np
import pytest
import xxhash

from geomarts.llm import queries, vantage_trees
from geomarts.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from geomarts.llm.tables import read_table
from geomarts.llm.union_find import find_roots, union
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    sorted_tuples,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_distance=3):
    """Label each fingerprint with the smallest index in its connected component."""
    fingerprints = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    labels = np.arange(len(fingerprints))
    while (
        (new_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1))
        != labels
    ).any():
        labels = new_labels
    return labels


def make_clustered_fingerprints():
    """Generate random fingerprints, chains of variants and a dense cluster varying in 20 bits."""
    rng = random.Random(0)
    fingerprints = [rng.getrandbits(64) for _ in range(1_000)]
    for _ in range(1_200):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))
        )
    fingerprints += [fingerprints[0] ^ rng.getrandbits(20) for _ in range(700)]
    return np.unique(np.array(fingerprints, np.uint64).astype(np.int64))


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS[1:], "ÀB c D e", random_text(33_000, seed=0)],
    ids=lambda t: repr(t[:9]),
)
def test_fingerprints_match_reference(text):
    assert simhash(text) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("max_distance", [0, 3, 6])
def test_vantage_tree_finds_all_pairs_within_max_distance(max_distance):
    fingerprints = make_clustered_fingerprints().astype(np.uint64)
    actual_pairs = {
        pair
        for endpoints in vantage_trees.find_close_pairs(fingerprints, max_distance)
        for pair in zip(*endpoints)
    }
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    assert actual_pairs == set(zip(*np.nonzero(np.triu(adjacency, 1))))


@pytest.mark.parametrize(
    "most_sampled", [200_000, 40], ids=["many shards", "oversize shards"]
)
def test_sharding_preserves_connected_components(table, monkeypatch, most_sampled):
    monkeypatch.setattr(vantage_trees, "MOST_SHARD", 300)
    monkeypatch.setattr(vantage_trees, "MOST_SAMPLED", most_sampled)
    fingerprints = make_clustered_fingerprints()
    fingerprints_df = table(
        [(fingerprint,) for fingerprint in fingerprints.tolist()], "fingerprint long"
    )
    forest_df = union(vantage_trees.find_spanning_edges(fingerprints_df, 3))
    roots = dict(
        find_roots(fingerprints_df, "fingerprint", forest_df, "root").collect()
    )
    assert roots == dict(
        zip(
            fingerprints,
            fingerprints[reference_components(fingerprints.astype(np.uint64))],
        )
    )


def test_union_find_handles_long_chain_and_high_degree_star(table, crowded):
    chain = [3, 9, 1, 8, 2, 7, 0, 6, 5, 4]
    edges = [*zip(chain, chain[1:]), *((n, 99) for n in range(50, 70)), (80, 80)]
    forest = dict(union(table(edges, "one long, other long")).collect())
    assert forest == dict.fromkeys(range(1, 10), 0) | dict.fromkeys(
        [*range(51, 70), 99], 50
    )


def test_groups_edge_case_rows_and_keeps_one_per_group(table):
    long_text = random_text(30_000, seed=0)
    rows = [
        *edge_case_rows(),
        (50, long_text + " and one more"),
        (None, long_text),
        (-1, "TWO\twords"),
    ]
    docs_df = with_conflicting_columns(table(rows))
    fingerprints = [simhash(text or "") for _, text in rows]
    labels = reference_components([fingerprint % 2**64 for fingerprint in fingerprints])
    representatives = {
        label: min(
            (r for r, row_label in zip(rows, labels) if row_label == label),
            key=lambda r: (r[0] is None, r[0]),
        )
        for label in labels
    }
    expected = [
        (row[0], fingerprint, representatives[label][0])
        for row, fingerprint, label in zip(rows, fingerprints, labels)
    ]
    assert sorted_tuples(
        find_near_duplicate_groups(docs_df).collect()
    ) == sorted_tuples(expected)

    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted_tuples(row[:2] for row in deduped_df.collect()) == sorted_tuples(
        representatives.values()
    )
    assert 50 not in dict(representatives.values())


def test_empty_input_returns_no_groups(table):
    assert find_near_duplicate_groups(table([])).collect() == []
    assert drop_near_duplicates(table([])).collect() == []


def test_query_matches_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    docs = read_table(spark, data_dir, "documents").orderBy("doc_id").collect()
    fingerprints = [reference_simhash(doc.text) for doc in docs]
    expected = [
        (doc.doc_id, f"{fingerprint:016x}", docs[label].doc_id)
        for doc, fingerprint, label in zip(
            docs, fingerprints, reference_components(fingerprints)
        )
    ]
    assert sorted_tuples(
        queries.simhash_groups(spark, data_dir).collect()
    ) == sorted_tuples(expected)
