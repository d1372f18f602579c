"""Compare graph and set algorithms with reference results on graphs with hubs and chains."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from geomarts.operators import hops, pair_counts, similarity
from geomarts.operators.contraction import (
    both_directions,
    detect_communities,
    connected_components,
)
from geomarts.operators.overlap import find_pairs_sharing_multiple_items
from geomarts.operators.pagerank import pagerank
from tests.support import (
    reference_components,
    create_df,
    sorted_rows,
    spy_on_materialize,
)


def create_edges_df(spark, edges):
    return both_directions(create_df(spark, edges, "a long, b long"), "a", "b")


def create_memberships_df(spark, sets: dict[int, set]):
    rows = [(member, item) for member, items in sets.items() for item in items]
    return create_df(spark, rows, "member long, item long")


@pytest.fixture(scope="module")
def sets() -> dict[int, set]:
    """Return item sets by member: most contain item 0, some are identical, a few are near-full."""
    rng = random.Random(8)
    small_sets = {
        n: {0, *rng.sample(range(12), rng.randrange(6))} - {n % 9} for n in range(70)
    }
    identical_sets = {n: {0, 1, 2, 3} for n in range(70, 76)}
    large_sets = {n: set(rng.sample(range(30), 26)) for n in range(76, 80)}
    return small_sets | identical_sets | large_sets


def test_connected_components_of_long_chain_star_and_isolated_pairs(spark):
    chain = random.Random(9).sample(range(-150, 150), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2**62, n) for n in range(500, 560)),
        (900, 901),
        (903, 902),
    ]
    component_by_node = reference_components(edges)
    sizes = Counter(component_by_node.values())
    expected = sorted(
        (node, component, sizes[component])
        for node, component in component_by_node.items()
    )
    assert sorted_rows(connected_components(create_edges_df(spark, edges))) == expected


def test_communities_match_ring_of_cliques_regardless_of_row_order(spark):
    clique_starts = range(0, 60, 10)
    edges = [
        edge
        for start in clique_starts
        for edge in combinations(range(start, start + 7), 2)
    ]
    edges += [(start, (start + 11) % 60) for start in clique_starts] + [(100, 101)]
    random.Random(10).shuffle(edges)
    expected = [(start + n, start, 7) for start in clique_starts for n in range(7)]
    actual_df = detect_communities(create_edges_df(spark, edges))
    assert sorted_rows(actual_df) == [*expected, (100, 100, 2), (101, 100, 2)]


def test_pagerank_converges_with_dangling_nodes_and_spider_traps(spark):
    rng, num_nodes = random.Random(11), 40
    weights = {tuple(rng.sample(range(30), 2)): rng.randint(1, 9) for _ in range(70)}
    weights |= {(0, n): 1 for n in range(1, num_nodes)} | {(30, 31): 1, (31, 30): 5}
    transition_matrix = np.zeros((num_nodes, num_nodes))
    for edge, weight in weights.items():
        transition_matrix[edge] = weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )

    rows = [(*edge, weight) for edge, weight in weights.items()]
    actual = dict(
        sorted_rows(
            pagerank(create_df(spark, rows, "node long, neighbour long, weight long"))
        )
    )
    assert actual == pytest.approx(dict(enumerate(expected)), rel=0.008)
    assert sum(actual.values()) == pytest.approx(1)


def test_hop_counts_match_bfs_on_graph_with_hubs(spark):
    rng = random.Random(12)
    edges = {tuple(sorted(rng.sample(range(50), 2))) for _ in range(50)}
    edges |= {(0, n) for n in range(40, 48)} | {(1, n) for n in range(30, 36)}
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)

    def get_shortest_path_length(start: int, end: int) -> int | None:
        visited = {start}
        for length in range(1, 5):
            visited = visited.union(*(neighbours[node] for node in visited))
            if end in visited:
                return length
        return None

    pairs = list(combinations(range(52), 2))
    actual_df = hops.with_hops(
        create_df(spark, pairs, "a long, b long"),
        "ab",
        create_edges_df(spark, edges),
        4,
    )
    assert sorted_rows(actual_df) == [
        (*pair, get_shortest_path_length(*pair)) for pair in pairs
    ]


def test_hop_search_frontier_stays_bounded_with_many_hubs(spark, monkeypatch):
    # Forty hubs in a ring each have a hundred followers, who also follow the next hub.
    edges = [
        (1000 + 100 * hub + n, (hub + offset) % 40)
        for hub in range(40)
        for n in range(100)
        for offset in (0, 1)
    ]
    pairs_df = create_df(
        spark, [(1000, 1001), (1000, 1200), (1000, 3000)], "a long, b long"
    )
    materialized_dfs = spy_on_materialize(monkeypatch, hops)
    actual_df = hops.with_hops(pairs_df, "ab", create_edges_df(spark, edges), 4)
    assert sorted_rows(actual_df, "b", "hops") == [(1001, 2), (1200, 4), (3000, None)]
    assert (
        sum(df.count() for df in materialized_dfs if "goal" in df.columns)
        < len(edges) / 4
    )


def test_finds_pairs_sharing_multiple_items(spark, sets):
    item_frequencies = Counter(item for items in sets.values() for item in items)
    expected = [
        (
            left,
            right,
            len(shared_items),
            sum(item_frequencies[item] for item in shared_items),
        )
        for left, right in combinations(sets, 2)
        if len(shared_items := sets[left] & sets[right]) >= 2
    ]
    assert (
        sorted_rows(
            find_pairs_sharing_multiple_items(
                create_memberships_df(spark, sets), F.col("holders")
            )
        )
        == expected
    )


@pytest.mark.parametrize("few_lists", [1, 64])
def test_counts_each_sharing_pair_once(spark, monkeypatch, sets, few_lists):
    monkeypatch.setattr(pair_counts, "FEW_LISTS", few_lists)
    monkeypatch.setattr(pair_counts, "LONGEST_LIST", 10)
    sharing_pairs = ((a, b) for a, b in combinations(sets, 2) if sets[a] & sets[b])
    expected = Counter(a % 2 for a, b in sharing_pairs if a % 2 == b % 2)
    memberships_df = create_memberships_df(spark, sets).withColumn(
        "group", F.col("member") % 2
    )
    assert (
        dict(sorted_rows(pair_counts.count_sharing_pairs(memberships_df))) == expected
    )


def test_most_frequent_item_in_long_list_is_counted_without_enumerating_pairs(
    spark, monkeypatch
):
    sets = {n: {0} for n in range(3_000)} | {n: set(range(70)) for n in range(20)}
    materialized_dfs = spy_on_materialize(monkeypatch, pair_counts)
    actual_df = pair_counts.count_sharing_pairs(
        create_memberships_df(spark, sets).withColumn("group", F.lit(1))
    )
    assert sorted_rows(actual_df) == [(1, 3_000 * 2_999 // 2)]
    assert [df.count() for df in materialized_dfs if "partner" in df.columns] == [
        20 * 20
    ]


def test_similarity_matches_exact_jaccard_for_small_and_large_sets(spark, sets):
    # Add sets of 66 consecutive items. Adjacent sets are exactly at the similarity threshold.
    sets = sets | {100 + n: set(range(22 * n, 22 * n + 66)) for n in range(60)}
    scored_pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(
            (member for member in sets if len(sets[member]) >= 4), 2
        )
    ]
    actual_df = similarity.find_similar_sets(
        create_memberships_df(spark, sets), threshold=0.5, min_items=4
    )
    assert sorted_rows(actual_df) == [pair for pair in scored_pairs if pair[-1] >= 0.5]
