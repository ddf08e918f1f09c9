"""Tests for the per-service explore panels built from saved summaries."""

import pytest

from tests.builders import shape, make_square_ring, make_trip, write_tables
from tipmeter.errors import InputError
from tipmeter.operators.summaries import build_all_summaries
from tipmeter.plans.explore import build_service_panels
from tipmeter.queries import inputs, overview

ZONES = [
    (1, "Busy", "Off the map", None),
    (2, "Quiet", "Park", None),
    (3, "Quiet", "Pier", None),
    (4, "Quiet", "Yard", None),
    (5, None, "Nowhere", None),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    trips = [
        *[make_trip(pulocationid=1)] * 100,
        *[make_trip(pulocationid=5)] * 10,
        make_trip(month=2, pulocationid=2),
        make_trip(month=2, pulocationid=3, tip_amount=0.0),
        make_trip(month=2, pulocationid=4, tip_amount=6.0),
        make_trip(month=2, pulocationid=4, tip_amount=0.0),
    ]
    shapes = [
        shape(name, [make_square_ring(5, 0, 5)]) for name in ("Park", "Pier", "Nowhere")
    ]
    return write_tables(
        tmp_path_factory.mktemp("explore"), trips, shapes=shapes, zones=ZONES
    )


@pytest.fixture(scope="module")
def saved(spark, data_dir):
    artifacts = inputs.create_artifact_folder(spark)
    artifacts.write_tables(build_all_summaries(inputs.load_pickups(spark, data_dir)))
    return artifacts.path


def test_map_defaults_to_known_borough_with_most_geolocated_trips(spark, data_dir):
    rows = (
        overview.explore_service(spark, data_dir).orderBy("panel", "list_no").collect()
    )
    assert [row[1:9] for row in rows] == [
        ("hourly_avg_tip", "", "8", 1, 114, 2.0, None, None),
        ("map", "Quiet", "Park", 1, 1, 1.0, 2.0, 7.0),
        ("map", "Quiet", "Yard", 2, 2, 0.5, None, None),
        ("map", "Quiet", "Pier", 3, 1, 0.0, 2.0, 7.0),
        ("monthly_tip_rate", "", "1", 1, 110, 1.0, None, None),
        ("monthly_tip_rate", "", "2", 2, 4, 0.5, None, None),
        ("top_zones", "Busy", "Off the map", 1, 100, 1.0, None, None),
    ]
    assert [row.label for row in rows if row.fill_color] == ["Park", "Pier"]
    assert rows[1].radius > rows[3].radius


@pytest.mark.parametrize("name", ["absent.geojson", "cut.geojson", "cut.parquet"])
def test_unreadable_geometry_only_omits_map_markers(
    spark, saved, tmp_path, caplog, name
):
    if name.startswith("cut"):
        # Simulate a truncated file.
        (tmp_path / name).write_text('{"type": "FeatureCollection", "features": [{"ty')
    rows = build_service_panels(spark, saved, str(tmp_path / name), "yellow").collect()
    assert len(rows) == 5 and {row.lat for row in rows} == {None}
    assert (
        "cannot be read" in caplog.text and "map of Busy has no markers" in caplog.text
    )


def test_unknown_service_or_borough_raises_with_valid_options(spark, saved, data_dir):
    shapes_path = inputs.get_shapes_path(data_dir)
    with pytest.raises(InputError, match=r"no blue; choose from \['yellow', 'green'\]"):
        build_service_panels(spark, saved, shapes_path, "blue")
    with pytest.raises(
        InputError, match=r"in quiet; choose from \['Busy', 'Quiet', 'Unknown'\]"
    ):
        build_service_panels(spark, saved, shapes_path, "yellow", borough="quiet")
    assert build_service_panels(spark, saved, shapes_path, "green").count() == 0
