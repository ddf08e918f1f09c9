"""Test trip distances and border crossings against hand-computed values and a reference BFS."""

import math
from collections import defaultdict
from functools import cache

import pytest

from tests.builders import shape, make_square_ring, make_trip, write_tables
from tipmeter.operators.spatial import EARTH_RADIUS_MILES
from tipmeter.queries import inputs
from tipmeter.queries.geography import trip_spatial_features


def test_spatial_features_for_connected_isolated_and_missing_shapes(spark, tmp_path):
    shapes = [
        *(shape(f"row {i}", [make_square_ring(5 * i, -2, 5)]) for i in range(13)),
        *(shape(f"spoke {i}", [[[0, -2], [-9, i]]]) for i in range(10)),
        shape("island", [make_square_ring(180, -2, 5)]),
    ]
    names = [*(feature["properties"]["zone"] for feature in shapes), "no shape"]
    miles_per_degree = math.radians(EARTH_RADIUS_MILES)
    expected = {
        ("row 1", "row 1"): (2, 2, 0.0, None, 0),
        ("row 0", "row 12"): (
            11,
            1,
            60 * miles_per_degree,
            2 / (60 * miles_per_degree),
            12,
        ),
        ("row 12", "row 0"): (
            1,
            11,
            60 * miles_per_degree,
            2 / (60 * miles_per_degree),
            12,
        ),
        ("spoke 2", "row 2"): (
            10,
            2,
            16.5 * miles_per_degree,
            2 / (16.5 * miles_per_degree),
            3,
        ),
        ("island", "island"): (0, 0, 0.0, None, 0),
        ("row 0", "island"): (
            11,
            0,
            180 * miles_per_degree,
            2 / (180 * miles_per_degree),
            None,
        ),
        ("row 1", "no shape"): (2, None, None, None, None),
        ("no shape", "no shape"): (None, None, None, None, None),
    }
    trips = [
        make_trip(pulocationid=names.index(a), dolocationid=names.index(b))
        for a, b in expected
    ]
    zones = [(i, "Corvane", name, None) for i, name in enumerate(names)]
    data_dir = write_tables(tmp_path, trips * 2, shapes=shapes, zones=zones)

    rows = trip_spatial_features(spark, data_dir).collect()
    assert len(rows) == 2 * len(expected)
    for row in rows:
        assert row[4:] == pytest.approx(expected[row[2:4]]), row


def test_border_crossings_match_breadth_first_search(spark, sample_dir):
    zones_by_point = defaultdict(set)
    adjacency = defaultdict(set)
    for feature in (
        inputs.load_outlines(spark, sample_dir).dropna(subset="zone").collect()
    ):
        for point in zip(feature.lons, feature.lats, strict=True):
            zones_by_point[point].add(feature.zone)
    for zones in zones_by_point.values():
        for zone in zones:
            adjacency[zone] |= zones - {zone}

    @cache
    def compute_hop_counts(origin: str) -> dict[str, int]:
        hops = {}
        frontier = {origin} & adjacency.keys()
        depth = 0
        while frontier:
            hops |= dict.fromkeys(frontier, depth)
            frontier = set().union(*map(adjacency.get, frontier)) - hops.keys()
            depth = depth + 1
        return hops

    rows = trip_spatial_features(spark, sample_dir).collect()
    neighbour_counts = {zone: len(neighbours) for zone, neighbours in adjacency.items()}
    assert len(rows) == inputs.table(spark, sample_dir).count()
    for row in rows:
        assert row.border_crossings == compute_hop_counts(row.pickup_zone).get(
            row.dropoff_zone
        )
        assert row.pickup_neighbours == neighbour_counts.get(row.pickup_zone)
