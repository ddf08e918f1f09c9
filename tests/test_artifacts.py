"""Tests for writing build artifacts and serving from the artifact folder alone."""

import json
import math
import shutil
from contextlib import suppress
from pathlib import Path

import pandas as pd
import pytest

from tests.builders import (
    make_edge_case_requests,
    make_learnable_trips,
    make_trip,
    write_tables,
)
from tests.comparison import assert_same_rows, run_sql
from tipmeter import schemas
from tipmeter.config import NUMERIC_FEATURES
from tipmeter.errors import ArtifactError, InputError
from tipmeter.operators.sampling import sample_rows
from tipmeter.plans import build
from tipmeter.queries.sql import load_statement
from tipmeter.sources.artifacts import ArtifactFolder
from tipmeter.sources.versions import VersionedFolder


def copy_artifacts(
    artifacts: ArtifactFolder, target_dir: Path, *exclude: str
) -> ArtifactFolder:
    shutil.copytree(
        artifacts.path, target_dir, ignore=shutil.ignore_patterns("*.crc", *exclude)
    )
    return ArtifactFolder(artifacts.spark, str(target_dir))


def test_published_tables_round_trip_csv_and_are_sorted(
    spark, awkward_dir, awkward_table, tmp_path
):
    folder = ArtifactFolder(spark, str(tmp_path))
    build.publish_summaries(awkward_table, sample_rows(awkward_table), folder)
    tables = folder.read_tables()
    assert_same_rows(tables.pop("sample_rows"), sample_rows(awkward_table))
    for name, df in tables.items():
        assert_same_rows(df, run_sql(load_statement(name), awkward_dir))

    part_files = sorted((tmp_path / "zone_summary.csv").glob("*.csv"))
    csv_pdf = pd.concat(pd.read_csv(part_file) for part_file in part_files)
    sorted_rows = tables["zone_summary"].orderBy("taxi_type", "zone_rank").collect()
    assert list(csv_pdf.pickup_zone) == [row.pickup_zone for row in sorted_rows]


def test_metrics_are_one_json_object_with_integer_counts(artifacts):
    metrics = json.loads(Path(artifacts.path, "metrics.json").read_text())
    assert set(metrics) == {"yellow", "green"}
    for row in build.build_report(artifacts).collect():
        assert metrics[row.taxi_type] == {
            name: row[name] for name in schemas.METRICS.names
        }
        assert isinstance(metrics[row.taxi_type]["samples_test"], int)
        assert row[1:7] == (12, 24, 4, 1800, 1500, 300)


@pytest.mark.parametrize(
    "lost, named",
    [
        ("zone_options.csv", "zone_options"),
        ("metrics.json", "metrics"),
        ("dataset_notes.md", "dataset_notes"),
        ("green_model_bundle", "green_model_bundle"),
        ("regressor", "yellow_model_bundle"),
    ],
)
def test_error_names_missing_artifact(artifacts, tmp_path, lost, named):
    with pytest.raises(ArtifactError) as exc_info:
        build.build_artifact_inventory(
            copy_artifacts(artifacts, tmp_path / "copy", lost)
        )
    assert exc_info.value.artifact == named


def test_error_names_corrupted_artifact(spark, tmp_path):
    folder = ArtifactFolder(spark, str(tmp_path))
    # Synthetic corrupted artifacts.
    (tmp_path / "hourly_summary.csv").write_text("taxi_type,hour\nyellow,1\n")
    (tmp_path / "zone_options.csv").write_text("zone,borough,option_no\nA,B,first\n")
    with pytest.raises(ArtifactError, match="'hourly_summary' has the columns"):
        folder.read_table("hourly_summary")
    with pytest.raises(ArtifactError, match="'zone_options' is unreadable"):
        folder.read_table("zone_options")
    for text in ('{"yellow": {"accuracy": 1}}', '{"yellow": {', ""):
        (tmp_path / "metrics.json").write_text(text)
        with pytest.raises(ArtifactError, match="'metrics'"):
            folder.read_metrics()


def expected_status(request: dict, fitted_services: set[str]) -> str:
    if request["taxi_type"] not in ("yellow", "green"):
        return "unknown_service"
    if any(
        request[name] is None or math.isnan(request[name]) for name in NUMERIC_FEATURES
    ):
        return "missing_number"
    return "ok" if request["taxi_type"] in fitted_services else "no_model"


def test_failed_version_slot_is_reused_first(spark, tmp_path):
    versions = VersionedFolder(spark, str(tmp_path), slots=3)
    written_slots = []
    for should_fail in (False, False, False, True, True, False, False):
        active_path = versions.current()
        with suppress(RuntimeError), versions.writing() as path:
            written_slots.append(int(Path(path).name))
            if should_fail:
                raise RuntimeError
        assert path != active_path and versions.current() == (
            active_path if should_fail else path
        )
    assert written_slots == [1, 2, 3, 1, 1, 1, 2]
    with pytest.raises(InputError, match="At least two"):
        VersionedFolder(spark, str(tmp_path), slots=1)
