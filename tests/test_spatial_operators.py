"""Test spatial joins, clustering and geometric medians against brute-force references."""

import random

import numpy as np
import pytest

from geomarts.operators import nearest, proximity, site_partitions
from geomarts.operators.density import density_clusters
from geomarts.operators.median import geometric_medians
from tests.support import (
    ALDER,
    NAN,
    NOWHERE,
    reference_components,
    create_df,
    great_circle_km,
    sorted_rows,
    random_positions,
)

POINTS_SCHEMA = "n long, lat double, lon double"
SITES_SCHEMA = "site_id long, site_lat double, site_lon double"
INVALID_POSITIONS = [NOWHERE, (NAN, 0.0), (95.0, 0.0), (10.0, None)]


def create_indexed_df(spark, positions: list[tuple], schema: str = POINTS_SCHEMA):
    return create_df(
        spark, [(n, *position) for n, position in enumerate(positions)], schema
    )


@pytest.fixture(params=["broadcast", "distributed"])
def either_way(request, monkeypatch):
    """Run a test with both the broadcast (small input) and distributed (large input) joins."""
    if request.param == "distributed":
        monkeypatch.setattr(nearest, "BROADCAST_SITES", 0)
        monkeypatch.setattr(site_partitions, "SPARE_SITES", 12)
        monkeypatch.setattr(proximity, "BROADCAST_CELLS", 0)


@pytest.fixture(scope="module")
def world() -> tuple[list[tuple], list[tuple]]:
    """Return points and sites in dense and sparse areas, with many sites at one position."""
    rng = random.Random(2)
    sites = (
        random_positions(rng, 120, 80)
        + random_positions(rng, 15, 20_000)
        + [ALDER] * 60
    )
    return (
        random_positions(rng, 250, 100)
        + random_positions(rng, 150, 20_000)
        + sites[::9],
        sites,
    )


def rank_sites_by_distance(point: tuple, sites: list[tuple]) -> list[tuple[float, int]]:
    return sorted((great_circle_km(point, site), n) for n, site in enumerate(sites))


def test_nearest_join_matches_at_any_distance_and_breaks_ties_by_id(
    spark, world, either_way
):
    points, sites = world
    joined_df = nearest.nearest_join(
        create_indexed_df(spark, points + INVALID_POSITIONS),
        create_indexed_df(spark, sites + INVALID_POSITIONS, SITES_SCHEMA),
    )
    matches = (rank_sites_by_distance(point, sites)[0] for point in points)
    expected = [(pytest.approx(km), site) for km, site in matches] + [
        (None, None)
    ] * len(INVALID_POSITIONS)
    assert [
        row[1:] for row in sorted_rows(joined_df, "n", "dist", "site_id")
    ] == expected


def test_k_nearest_sites_are_ordered_by_distance(spark, world, either_way):
    points, sites = world
    result_df = nearest.with_nearest_sites(
        create_indexed_df(spark, points),
        create_indexed_df(spark, sites, SITES_SCHEMA),
        4,
    )
    actual = [ids for _, ids in sorted_rows(result_df.select("n", "nearest.site_id"))]
    assert actual == [
        [site for _, site in rank_sites_by_distance(point, sites)[:4]]
        for point in points
    ]


@pytest.mark.parametrize("radius_km", [0.0, 1.0, 700.0])
def test_radius_join_finds_each_pair_once(spark, crowded, radius_km):
    points = random_positions(random.Random(3), 120, 2 * radius_km + 0.1) + [ALDER] * 12
    right_df = create_indexed_df(
        spark, points, "m long, other_lat double, other_lon double"
    )
    joined_df = proximity.radius_join(
        create_indexed_df(spark, points), right_df, radius_km
    )
    assert sorted_rows(joined_df, "n", "m") == [
        (n, m)
        for n, left in enumerate(points)
        for m, right in enumerate(points)
        if great_circle_km(left, right) <= radius_km
    ]


@pytest.mark.parametrize("radius_km", [-1.0, NAN])
def test_radius_join_rejects_negative_or_nan_radius(spark, radius_km):
    with pytest.raises(ValueError, match="radius_km"):
        proximity.radius_join(
            create_indexed_df(spark, []), create_indexed_df(spark, []), radius_km
        )


def test_circle_join_handles_mixed_radii(spark, either_way):
    rng = random.Random(4)
    points = random_positions(rng, 200, 40) + random_positions(rng, 50, 20_000)
    radii = [0.5, 20.0, 33.0, 400.0, 1500.0, 25_000.0]
    circles = [(*centre, rng.choice(radii)) for centre in random_positions(rng, 40, 30)]
    schema = "m long, centre_lat double, centre_lon double, radius_km double"
    joined_df = proximity.circle_join(
        create_indexed_df(spark, points), create_indexed_df(spark, circles, schema)
    )
    assert sorted_rows(joined_df, "n", "m") == [
        (n, m)
        for n, point in enumerate(points)
        for m, (lat, lon, km) in enumerate(circles)
        if great_circle_km(point, (lat, lon)) <= km
    ]


def test_density_clusters_match_reference_dbscan(spark):
    points = (
        random_positions(random.Random(5), 420, 3.5)
        + [(10.0, 10.0)] * 5
        + [(20.0, 20.0)] * 4
    )
    adjacency = [
        {m for m, other in enumerate(points) if great_circle_km(point, other) <= 1}
        for point in points
    ]
    core = {n for n, neighbours in enumerate(adjacency) if len(neighbours) > 4}
    labels = reference_components([(n, m) for n in core for m in adjacency[n] & core])
    expected = []
    for n, neighbours in enumerate(adjacency):
        role = "core" if n in core else "border" if neighbours & core else "noise"
        expected.append(
            (n, role, min((labels[m] for m in neighbours & core), default=None))
        )

    assert {role for _, role, _ in expected} == {"core", "border", "noise"}
    assert (
        sorted_rows(density_clusters(create_indexed_df(spark, points), "n", 1.0, 4))
        == expected
    )


def test_geometric_median_minimizes_mean_distance(spark):
    rng = random.Random(6)
    groups = [
        [ALDER],
        [(0.0, 0.0), (0.0, 180.0)],
        random_positions(rng, 80, 20, [(-16.8, 180.0)]) + [(40.0, 10.0)] * 3,
        random_positions(rng, 80, 300, [(90.0, 0.0)]),
        random_positions(rng, 80, 20_000),
    ]
    rows = [(n, *point) for n, points in enumerate(groups) for point in points]
    medians_df = geometric_medians(create_df(spark, rows, POINTS_SCHEMA), "n")
    actual = sorted_rows(medians_df, "n", "positions", "lat", "lon", "mean_km")

    assert [row[:2] for row in actual] == [
        (n, len(points)) for n, points in enumerate(groups)
    ]
    for points, (_, _, lat, lon, mean_km) in zip(groups, actual):
        candidates = [
            (lat, lon),
            *points,
            *random_positions(rng, 200, mean_km / 2, [(lat, lon)]),
        ]
        mean_distances = [
            np.mean([great_circle_km(c, point) for point in points]) for c in candidates
        ]
        assert mean_km == pytest.approx(mean_distances[0], abs=1e-3)
        assert mean_km <= 1.002 * min(mean_distances) + 0.005
