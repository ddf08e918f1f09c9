"""Build an artifact folder offline from raw trips, and validate its contents."""

from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipmeter.config import MONTH_KEY, SEED, SERVICE_NAMES, YEAR
from tipmeter.functions.measures import sum_if
from tipmeter.models.boosting import DEFAULT_SETTINGS, BoostingSettings
from tipmeter.models.bundles import bundle_name, load_bundles, save_bundles
from tipmeter.models.diagnostics import service_metrics
from tipmeter.models.hurdle import HurdleModel, fit_services
from tipmeter.operators.holdout import temporal_holdout
from tipmeter.operators.quality import cleaning_funnel, dataset_profile
from tipmeter.operators.reports import dataset_notes
from tipmeter.operators.reshape import union_all
from tipmeter.operators.sampling import sample_rows
from tipmeter.operators.summaries import build_all_summaries
from tipmeter.plans.ingest import write_training_table
from tipmeter.runtime.concurrency import run_concurrently
from tipmeter.runtime.scratch import work_folder
from tipmeter.sources.artifacts import METRICS, NOTES, ArtifactFolder
from tipmeter.sources.trip_data import TripData, open_trip_data
from tipmeter.sources.versions import VersionedFolder


def build_artifacts(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    seed: int = SEED,
    sample_caps: Mapping[str, int] | None = None,
    year: int = YEAR,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    max_retained_builds: int | None = None,
) -> ArtifactFolder:
    """Write models, metrics, summaries and notes, replacing those of an earlier build.

    With `sample_caps`, models and summaries use a sample of each monthly file instead of all
    trips. `seed` controls all randomness. Raw trips are cleaned once, into a scratch table
    that all later steps share.

    Each build is written to a numbered subfolder and becomes current only when it is complete,
    so an interrupted build leaves the previous one active. `open_artifacts` resolves the current
    build. If `max_retained_builds` is set and reached, a new build replaces the oldest.
    """
    data = open_trip_data(spark, input_folder, year)
    builds = VersionedFolder(spark, output_folder, max_retained_builds)
    with builds.writing() as path, work_folder(spark, "training") as scratch_folder:
        artifacts = ArtifactFolder(spark, path)
        training_df = write_training_table(data, scratch_folder, sample_caps, seed)

        def write_metrics(models: Mapping[str, HurdleModel]) -> None:
            artifacts.write_metrics(service_metrics(training_df, models))

        def publish_models_and_metrics() -> None:
            publish_models(
                training_df, artifacts, replace(settings, seed=seed), write_metrics
            )

        def publish_summaries_and_notes() -> None:
            publish_summaries(
                training_df, sample_rows(training_df, seed=seed), artifacts
            )
            profile = dataset_profile(
                _count_rows_per_file(data, training_df, sample_caps),
                data.lookup,
                sample_caps or {},
            )
            artifacts.write_notes(dataset_notes(profile, year))

        run_concurrently(spark, publish_models_and_metrics, publish_summaries_and_notes)
    return artifacts


def _count_rows_per_file(
    data: TripData, training_df: DataFrame, sample_caps: Mapping[str, int] | None
) -> DataFrame:
    """Count the raw and clean rows of each file.

    Without sampling, the training table holds every clean row, which saves a cleaning pass.
    """
    if sample_caps:
        return cleaning_funnel(data.trips, data.files)
    counts = data.files
    for name, df in {"raw_rows": data.trips, "clean_rows": training_df}.items():
        monthly_counts = df.groupBy(*MONTH_KEY).agg(F.count("*").alias(name))
        counts = counts.join(monthly_counts, list(MONTH_KEY), "left")
    return counts


def publish_models(
    training_df: DataFrame,
    artifacts: ArtifactFolder,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    concurrent_task: Callable[[Mapping[str, HurdleModel]], None] = lambda models: None,
) -> dict[str, HurdleModel]:
    """Fit a model per service on the training months of a stored table, and save its bundle.

    Saving leaves the executors nearly idle, so `concurrent_task` runs on the models in parallel.
    """
    spark = artifacts.spark
    models = fit_services(temporal_holdout(training_df).fit, settings)
    run_concurrently(
        spark,
        lambda: save_bundles(spark, models, artifacts.path),
        lambda: concurrent_task(models),
    )
    return models


def publish_summaries(
    training_df: DataFrame, sample: DataFrame, artifacts: ArtifactFolder
) -> None:
    """Write the three summaries and the zone options of a training table, and its sample rows."""
    run_concurrently(
        artifacts.spark,
        lambda: artifacts.write_tables(build_all_summaries(training_df)),
        lambda: artifacts.write_tables({"sample_rows": sample}),
    )


def build_report(artifacts: ArtifactFolder) -> DataFrame:
    """Return a completed build's summary row counts, total trips and metrics per service.

    Evaluating the report fails if the summaries have different trip totals.
    """
    grains = ("monthly", "hourly", "zone")
    tables = artifacts.read_tables(f"{grain}_summary" for grain in grains)
    summary_rows = union_all(
        tables[f"{grain}_summary"].select(
            "taxi_type", "trips", F.lit(grain).alias("kind")
        )
        for grain in grains
    )
    totals = [sum_if(F.col("kind") == grain, F.col("trips")) for grain in grains]
    validated_total = F.when(
        F.least(*totals) == F.greatest(*totals), totals[0]
    ).otherwise(F.raise_error("The summaries disagree about the number of trips"))
    counts = summary_rows.groupBy("taxi_type").agg(
        *(
            F.count_if(F.col("kind") == grain).alias(f"{grain}_rows")
            for grain in grains
        ),
        validated_total.alias("summary_trips"),
    )
    return counts.join(artifacts.read_metrics(), "taxi_type")


def build_artifact_inventory(artifacts: ArtifactFolder) -> DataFrame:
    """Load every artifact using only the folder's contents, and count its `records` and `trips`."""
    spark = artifacts.spark
    tables, models, metrics, notes = run_concurrently(
        spark,
        artifacts.read_tables,
        lambda: load_bundles(spark, artifacts.path),
        artifacts.read_metrics,
        artifacts.read_notes,
    )
    artifact_dfs = {
        **tables,
        METRICS: metrics,
        **{
            bundle_name(name): spark.range(int(name in models))
            for name in SERVICE_NAMES
        },
        NOTES: spark.range(int(bool(notes))),
    }

    def count_records(name: str, df: DataFrame) -> DataFrame:
        total_trips = (
            F.coalesce(F.sum("trips"), F.lit(0))
            if "trips" in df.columns
            else F.lit(None)
        )
        counts = df.agg(F.lit(name), F.count("*"), total_trips.cast("long"))
        return counts.toDF("artifact", "records", "trips")

    return union_all(count_records(name, df) for name, df in artifact_dfs.items())
