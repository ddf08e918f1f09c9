"""Tests for publishing per-borough maps from a saved zone summary and reading them back."""

import pytest

from tests.builders import make_df, shape, make_square_ring, write_tables
from tipmeter import schemas
from tipmeter.cli import main
from tipmeter.errors import InputError
from tipmeter.plans.atlas import MapCatalog
from tipmeter.queries import inputs
from tipmeter.sources.artifacts import ArtifactFolder

ZONES = [
    ("yellow", "Isle", "Quay", 30, 0.5, 2.0, 1),
    ("yellow", "Isle", "Mill", 10, 0.9, None, 2),
    ("yellow", "Isle", "Unplaced", 500, 0.1, 9.0, 3),
    ("yellow", "Heath", "Mill", 40, 0.7, 3.0, 4),
    ("yellow", "Unknown", "Quay", 900, 0.6, 1.0, 5),
    ("yellow", "Marsh", "quay", 70, 0.6, 1.0, 6),
    ("green", "Unknown", "Mill", 5, 1.0, 4.0, 1),
]


@pytest.fixture(scope="module")
def city(spark, tmp_path_factory) -> str:
    """Return a directory containing the zone summary and zone shapes, but no trips."""
    shapes = [
        shape("Quay", [make_square_ring(0, 10, 0)]),
        shape("Mill", [make_square_ring(4, 20, 0)]),
    ]
    data_dir = write_tables(tmp_path_factory.mktemp("city"), shapes=shapes)
    rows = [dict(zip(schemas.ZONE_SUMMARY.names, zone, strict=True)) for zone in ZONES]
    summary_df = make_df(spark, rows, schemas.ZONE_SUMMARY)
    ArtifactFolder(spark, data_dir).write_tables({"zone_summary": summary_df})
    return data_dir


def test_publishes_legend_per_map_and_default_borough_per_service(
    spark, city, tmp_path, caplog
):
    map_catalog = MapCatalog(spark, str(tmp_path))
    entries = {
        row[:3]: row[3:]
        for row in map_catalog.publish(city, inputs.get_shapes_path(city)).collect()
    }
    assert entries["yellow", "Isle", "tip_rate"] == (2, 40, 0.5, 0.9, 15, 2, False)
    assert entries["yellow", "Isle", "avg_tip_amount"] == (1, 30, 2, 2, 10, 0, False)
    defaults = {key[:2] for key, entry in entries.items() if entry[-1]}
    assert (len(entries), defaults) == (8, {("yellow", "Heath"), ("green", "Unknown")})

    assert map_catalog.markers("yellow", "tip_rate").select(
        "pickup_borough"
    ).collect() == [("Heath",)]
    isle_markers = map_catalog.markers("yellow", "tip_rate", "Isle").collect()
    assert {row.pickup_zone: row.intensity for row in isle_markers} == {
        "Quay": 0,
        "Mill": 1,
    }
    assert map_catalog.unmapped_boroughs().collect() == [("yellow", "Marsh", 70)]
    assert "no yellow map of Marsh, which has 70 trips" in caplog.text
    with pytest.raises(InputError, match="no yellow map of tip_rate in Marsh"):
        map_catalog.markers("yellow", "tip_rate", "Marsh")


def test_republishing_overwrites_all_maps(spark, city, tmp_path):
    output_dir = str(tmp_path / "atlas")
    empty_shapes_path = inputs.get_shapes_path(write_tables(tmp_path / "bare"))
    with pytest.raises(InputError, match="No maps have been published"):
        MapCatalog(spark, output_dir).catalog()
    for shapes_path, expected_count in (
        (inputs.get_shapes_path(city), 8),
        (empty_shapes_path, 0),
    ):
        assert main(["atlas", city, shapes_path, output_dir]) == 0
        assert MapCatalog(spark, output_dir).catalog().count() == expected_count
