"""Test that sweep and grid clustering agree, and that users with few points skip the grid."""

import random
from itertools import combinations

import pytest

from geomarts.operators import density
from geomarts.sources.scratch import materialize
from tests.costs import measured
from tests.support import reference_components, create_df, great_circle_km, sorted_rows


@pytest.fixture(scope="module")
def points() -> list[tuple]:
    """Return `(id, owner, lat, lon)` rows near the equator, the antimeridian and the North Pole."""
    rng, positions = random.Random(5), []
    for _ in range(100):
        positions.append((rng.uniform(-0.005, 0.005), rng.uniform(0, 0.015)))
        positions.append(
            (rng.uniform(60, 60.01), (rng.uniform(-0.015, 0.015) + 360) % 360 - 180)
        )
        positions.append((rng.uniform(89.992, 90), rng.uniform(-180, 180)))
    return [
        (n, int(n % 5 < 2), *position)
        for n, position in enumerate(positions + positions[:20])
    ]


def run_clustering(spark, points: list[tuple]) -> list[tuple]:
    points_df = materialize(
        create_df(spark, points, "id long, owner long, lat double, lon double")
    )
    return sorted_rows(
        density.single_linkage_clusters(points_df, "owner", 0.2),
        "id",
        "owner",
        "cluster",
    )


def test_small_groups_are_shuffled_once_and_match_reference_clusters(spark, points):
    with measured(spark, broadcast="10MB") as metrics:
        actual = run_clustering(spark, points)
    edges = [
        (left[0], right[0])
        for left, right in combinations(points, 2)
        if left[1] == right[1] and great_circle_km(left[2:], right[2:]) <= 0.2
    ]
    expected = reference_components(edges)
    label_pairs = {
        ((owner, cluster), expected.get(n, n)) for n, owner, cluster in actual
    }
    assert len(actual) == len(points)
    assert (
        len(label_pairs)
        == len({a for a, _ in label_pairs})
        == len({b for _, b in label_pairs})
    )
    assert 0 < metrics.shuffled_rows < 2 * len(points)


def test_grid_clustering_of_large_group_matches_sweep(spark, points, monkeypatch):
    sweep_clusters = run_clustering(spark, points)
    monkeypatch.setattr(density, "SMALL_OWNER", len(points) // 2)
    assert run_clustering(spark, points) == sweep_clusters
