"""Tests for the CLI commands, run in the shared test Spark session."""

from pathlib import Path

import pandas as pd
import pytest

from tipmeter.cli import main
from tipmeter.queries.catalog import REPORTS


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> str:
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run_command


def test_overview_and_explore_read_from_artifacts(run, artifacts):
    overview_output = run("overview", artifacts.path)
    assert "## Yellow" in overview_output and "Split policy" in overview_output
    assert overview_output.count("|true ") == 20
    explore_output = run("explore", artifacts.path)
    assert "monthly_tip_rate" in explore_output and "Old Mill" in explore_output


def test_predict(run, artifacts):
    output = run("predict", artifacts.path, "Old Mill", "Old Mill", "--fare-amount", 30)
    assert "Expected tip value for this ride: $" in output


def test_map_writes_markers(run, artifacts, learnable_dir, tmp_path):
    shapes_path = f"{learnable_dir}/zone_shapes.parquet"
    assert "Old Mill" in run("map", artifacts.path, shapes_path, tmp_path)
    assert len(pd.read_parquet(tmp_path / "map_markers")) == 2 * 2 * 3


def test_service_option_filters_output(run, artifacts, learnable_dir, tmp_path):
    output = run("explore", artifacts.path, "--service", "green")
    assert "green" in output and "yellow" not in output
    shapes_path = f"{learnable_dir}/zone_shapes.parquet"
    run(
        "map", Path(artifacts.path).parent, shapes_path, tmp_path, "--service", "yellow"
    )
    assert set(pd.read_parquet(tmp_path / "map_markers").taxi_type) == {"yellow"}


def test_unknown_borough_error_lists_valid_boroughs(artifacts, tmp_path, capsys):
    assert (
        main(
            [
                "map",
                artifacts.path,
                "shapes.parquet",
                str(tmp_path),
                "--borough",
                "Isle",
            ]
        )
        == 1
    )
    assert (
        "No trips start in Isle; choose from ['Corvane', 'Halverne']"
        in capsys.readouterr().err
    )


def test_reissue_updates_prepared_table(run, awkward_dir, tmp_path):
    run("prepare", awkward_dir, tmp_path)
    reissues_path = f"{awkward_dir}/green_reissues.parquet"
    run("reissue", awkward_dir, reissues_path, tmp_path, "--service", "green")
    assert (
        len(pd.read_parquet(tmp_path / "model_table/taxi_type=green/pickup_month=4"))
        == 13
    )


def test_panels_show_selected_service_with_markers(run, artifacts, learnable_dir):
    shapes_path = f"{learnable_dir}/zone_shapes.parquet"
    output = run("panels", artifacts.path, shapes_path, "--service", "green")
    assert "top_zones" in output and "|map " in output and "yellow" not in output


def test_load_parts_writes_trips_and_prints_summary(run, awkward_dir, tmp_path):
    parts_path = f"{awkward_dir}/green_reissues.parquet"
    assert "converted" in run("load-parts", parts_path, tmp_path, "--service", "green")
    assert len(pd.read_parquet(tmp_path / "accepted_trips")) == len(
        pd.read_parquet(parts_path)
    )


def test_retrain_requires_prepared_table(spark, tmp_path, capsys):
    assert main(["retrain", str(tmp_path), str(tmp_path / "registry")]) == 1
    assert "model_table does not exist" in capsys.readouterr().err


def test_report_save_option_writes_parquet(run, awkward_dir, tmp_path):
    run("report", "dataset_profile", awkward_dir, "--save", tmp_path / "profile")
    assert sorted(pd.read_parquet(tmp_path / "profile").file_count) == [13, 13]


def test_every_report_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "reports.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in REPORTS if f"`{name}`" not in docs] == []


def test_missing_input_exits_with_error_message(spark, tmp_path, capsys):
    assert main(["build", str(tmp_path / "nowhere"), str(tmp_path / "out")]) == 1
    assert "nowhere does not exist" in capsys.readouterr().err
