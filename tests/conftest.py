import os

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import builders
from tipmeter.models.boosting import BoostingSettings
from tipmeter.plans.build import build_artifacts
from tipmeter.queries import inputs
from tipmeter.sources.artifacts import ArtifactFolder


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session in a DST time zone, to catch results that depend on the time zone.

    Codegen fallback is disabled so that compilation errors fail the test instead of silently
    slowing it down.
    """
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "3g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.fallback", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return builders.write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def awkward_table(spark, awkward_dir) -> DataFrame:
    return inputs.table(spark, awkward_dir).cache()


@pytest.fixture(scope="session")
def learnable_dir(tmp_path_factory) -> str:
    return builders.write_tables(
        tmp_path_factory.mktemp("learnable"),
        builders.make_learnable_trips(),
        requests=builders.make_edge_case_requests(),
        shapes=builders.make_edge_case_shapes(),
    )


@pytest.fixture(scope="session")
def learnable_table(spark, learnable_dir) -> DataFrame:
    return inputs.table(spark, learnable_dir).cache()


@pytest.fixture(scope="session")
def small_trees() -> BoostingSettings:
    """Return small boosting settings that suffice to fit both patterns in the learnable trips."""
    return BoostingSettings(max_rounds=3, max_depth=3)


@pytest.fixture(scope="session")
def artifacts(spark, learnable_dir, small_trees, tmp_path_factory) -> ArtifactFolder:
    folder = str(tmp_path_factory.mktemp("artifacts"))
    return build_artifacts(spark, learnable_dir, folder, settings=small_trees)
