"""Input loaders shared by several reports."""

from pyspark.sql import DataFrame, SparkSession

from tipmeter.functions.features import in_fit_months, in_test_months
from tipmeter.models.hurdle import HurdleModel, fit_services
from tipmeter.operators.holdout import Holdout, temporal_holdout
from tipmeter.operators.maps import feature_outlines
from tipmeter.operators.model_table import clean_trips, model_table, with_zone_names
from tipmeter.operators.summaries import zone_options, zone_summary
from tipmeter.plans.build import publish_models
from tipmeter.plans.ingest import write_training_table
from tipmeter.runtime.concurrency import run_concurrently
from tipmeter.runtime.scratch import materialize, create_scratch_folder
from tipmeter.sources.artifacts import ArtifactFolder
from tipmeter.sources.requests import read_requests
from tipmeter.sources.trip_data import open_trip_data
from tipmeter.sources.zones import read_shape_table


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned trips without zone names."""
    return clean_trips(open_trip_data(spark, data_dir).trips)


def load_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned trips with their pickup zone names."""
    data = open_trip_data(spark, data_dir)
    return with_zone_names(clean_trips(data.trips), data.lookup, ["pickup"])


def table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training table unmaterialized, for reports that read it only once or twice."""
    data = open_trip_data(spark, data_dir)
    return model_table(data.trips, data.lookup)


def load_holdout(spark: SparkSession, data_dir: str) -> Holdout:
    """Load the training and test splits, each scanning only the files for its own months."""
    data = open_trip_data(spark, data_dir)
    return Holdout(
        fit=model_table(data.trips_in(in_fit_months()), data.lookup),
        test=model_table(data.trips_in(in_test_months()), data.lookup),
    )


def materialize_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training table to a scratch folder, since model fitting reads it many times."""
    return write_training_table(
        open_trip_data(spark, data_dir), create_scratch_folder(spark, "training")
    )


def build_table_and_models(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, dict[str, HurdleModel]]:
    """Return the materialized training table and the models fitted on its training split."""
    training_df = materialize_training_table(spark, data_dir)
    return training_df, fit_services(temporal_holdout(training_df).fit)


def load_zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_summary(load_pickups(spark, data_dir))


def options(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(zone_options(load_pickups(spark, data_dir)), "zone-options")


def get_shapes_path(data_dir: str) -> str:
    return f"{data_dir}/zone_shapes.parquet"


def shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_shape_table(spark, get_shapes_path(data_dir))


def load_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_outlines(shapes(spark, data_dir))


def get_requests_path(data_dir: str) -> str:
    return f"{data_dir}/tip_requests.parquet"


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_requests(spark, get_requests_path(data_dir))


def create_artifact_folder(spark: SparkSession) -> ArtifactFolder:
    return ArtifactFolder(spark, create_scratch_folder(spark, "artifacts"))


def build_serving_artifacts(spark: SparkSession, data_dir: str) -> ArtifactFolder:
    """Create an artifact folder with the model bundles and zone options needed for scoring."""
    training_df = materialize_training_table(spark, data_dir)
    artifacts = create_artifact_folder(spark)
    run_concurrently(
        spark,
        lambda: publish_models(training_df, artifacts),
        lambda: artifacts.write_tables({"zone_options": zone_options(training_df)}),
    )
    return artifacts
