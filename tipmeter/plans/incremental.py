"""Jobs that update stored results incrementally, file by file, instead of rebuilding them.

Each job is safe to interrupt and rerun: progress is checkpointed only after, or together with,
its output, and any work without a checkpoint is repeated.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tipmeter import schemas
from tipmeter.config import MONTH_KEY, ZONE_KEY
from tipmeter.functions.measures import tipped_count, trip_count
from tipmeter.operators.joins import join_lookup
from tipmeter.operators.model_table import clean_trips, model_table, with_zone_names
from tipmeter.operators.summaries import monthly_summary
from tipmeter.plans.ingest import write_training_table, open_training_table
from tipmeter.runtime.scratch import materialize
from tipmeter.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP_NTZ
from tipmeter.sources.conform import require_input
from tipmeter.sources.monthly_table import MonthPartition, month_partition_filter
from tipmeter.sources.snapshots import Snapshots, upsert
from tipmeter.sources.trip_data import TripData
from tipmeter.sources.trips import FIRST_EDITION, require_unchanged_months

# Number of files processed per batch. An interruption loses at most one batch of work.
FILES_PER_BATCH = 16

_BUILD_PROGRESS = "build_progress"
_FILE_KEY = ["taxi_type", "source_file"]
_FILE_SCHEMA = schemas.MONTHLY_FILES


def _iter_pending_batches(
    get_pending_files: Callable[[], DataFrame], files_per_step: int
) -> Iterator[list[Row]]:
    """Yield batches of pending files, re-querying before each batch, until none remain."""
    while batch := get_pending_files().take(files_per_step):
        yield batch


def _names(files: list[Row]) -> list[str]:
    return [file.source_file for file in files]


def _get_month_partitions(files: list[Row]) -> list[MonthPartition]:
    return [(file.taxi_type, file.pickup_month) for file in files]


class ResumableBuild:
    """Builds the training table with checkpoints, so a rerun skips completed monthly files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = open_training_table(spark, folder)
        progress_schema = schemas.struct(*_FILE_SCHEMA, finished_in_run=INT)
        self._progress = Snapshots(
            spark, f"{folder}/{_BUILD_PROGRESS}", finished=progress_schema
        )

    def run(
        self,
        data: TripData,
        through_month: int | None = None,
        files_per_step: int = FILES_PER_BATCH,
    ) -> None:
        """Process all pending files, or only those up to `through_month`.

        Output that was written but not checkpointed is overwritten. So is any month partition that
        now maps to a different file because a late or removed file shifted the positions.
        """
        files = data.files.select(*_FILE_SCHEMA.names)
        run_number = 1
        if self._progress.exists():
            run_number += self.finished().agg(F.max("finished_in_run")).first()[0] or 0
            self._empty_months_without_a_file(files)
        if through_month is not None:
            files = files.where(F.col("pickup_month") <= through_month)

        def get_pending_files() -> DataFrame:
            pending_files = files.join(self.finished(), _FILE_SCHEMA.names, "left_anti")
            return pending_files.orderBy("pickup_month", "taxi_type")

        for batch in _iter_pending_batches(get_pending_files, files_per_step):
            training_df = model_table(data.trips_of(_names(batch)), data.lookup)
            self.table.replace_months(training_df, _get_month_partitions(batch))
            completed_files = files.where(F.col("source_file").isin(_names(batch)))
            completed_files = completed_files.withColumn(
                "finished_in_run", F.lit(run_number)
            )
            self._progress.commit(
                finished=upsert(self.finished(), completed_files, MONTH_KEY)
            )

    def finished(self) -> DataFrame:
        """Return the files whose trips have been written, each with its month."""
        return self._progress.read("finished")

    def report(self) -> DataFrame:
        """Return each completed file with its run number and stored trip counts."""
        distinct_trips = F.count_distinct("trip_id").alias("distinct_trips")
        grouped = self.table.read().groupBy(*MONTH_KEY)
        counts = grouped.agg(trip_count(), distinct_trips, tipped_count())
        return self.finished().join(counts, list(MONTH_KEY), "left").fillna(0)

    def _empty_months_without_a_file(self, files: DataFrame) -> None:
        def get_orphaned_months() -> DataFrame:
            return self.finished().join(files, list(MONTH_KEY), "left_anti")

        for batch in _iter_pending_batches(get_orphaned_months, FILES_PER_BATCH):
            self.table.empty_months(_get_month_partitions(batch))
            self._progress.commit(
                finished=self.finished().where(
                    ~month_partition_filter(_get_month_partitions(batch))
                )
            )


class ReissuableTable:
    """The training table and its monthly summary, kept in step with republished files.

    It can take over the table of a `ResumableBuild`, and must be its only writer from then on.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = open_training_table(spark, folder)
        self._folder = folder
        self._state = Snapshots(
            spark,
            f"{folder}/editions",
            files=_FILE_SCHEMA,
            replaced=schemas.struct(*_FILE_SCHEMA, edition=INT),
            summary=schemas.MONTHLY_SUMMARY,
        )

    def build(self, data: TripData) -> None:
        """Run a full rebuild from the first edition of every file."""
        write_training_table(data, self._folder)
        self._start_record(data.files)

    def apply(self, data: TripData, reissues: DataFrame) -> None:
        """Overwrite each reissued month with its latest edition, if newer than the applied one.

        An edition is a complete file, so its partition is overwritten even if it has no clean
        trips. Fails without overwriting anything if the file-to-month mapping has changed since
        the table was written.
        """
        if not self._state.exists():
            require_input(data.spark, f"{self._folder}/{_BUILD_PROGRESS}")
            self._start_record(ResumableBuild(data.spark, self._folder).finished())
        require_unchanged_months(self._state.read("files"), data.files)
        latest_editions = reissues.groupBy(*_FILE_KEY).agg(
            F.max("edition").alias("edition")
        )
        candidates = materialize(
            latest_editions.join(data.files, _FILE_KEY), "offered-editions"
        )
        candidates = candidates.select(*_FILE_SCHEMA.names, "edition")

        def get_pending_files() -> DataFrame:
            applied_editions = self._state.read("replaced").withColumnRenamed(
                "edition", "in_use"
            )
            joined = candidates.join(applied_editions, _FILE_SCHEMA.names, "left")
            return joined.where(
                F.col("in_use").isNull() | (F.col("edition") > F.col("in_use"))
            )

        for batch in _iter_pending_batches(get_pending_files, FILES_PER_BATCH):
            batch_files = candidates.where(F.col("source_file").isin(_names(batch)))
            trips = join_lookup(reissues, batch_files, [*_FILE_KEY, "edition"], "inner")
            self.table.replace_months(
                model_table(trips, data.lookup), _get_month_partitions(batch)
            )

            refreshed = monthly_summary(
                self.table.read().where(
                    month_partition_filter(_get_month_partitions(batch))
                )
            )
            unchanged = self._state.read("summary").join(
                batch_files, list(MONTH_KEY), "left_anti"
            )
            self._state.commit(
                files=upsert(self._state.read("files"), batch_files, MONTH_KEY),
                replaced=upsert(self._state.read("replaced"), batch_files, MONTH_KEY),
                summary=unchanged.unionByName(refreshed),
            )

    def summary(self) -> DataFrame:
        """Return the stored monthly summary, with the source edition of each month."""
        edition = F.coalesce("edition", F.lit(FIRST_EDITION)).alias("edition")
        return (
            self._state.read("summary")
            .join(self._state.read("replaced"), list(MONTH_KEY), "left")
            .select(*MONTH_KEY, edition, *schemas.TIP_MEASURES.names, "avg_fare_amount")
        )

    def _start_record(self, files: DataFrame) -> None:
        """Initialize the state from the stored table, treating every month as a first edition."""
        empty_replaced = self._state.read("replaced").limit(0)
        summary = monthly_summary(self.table.read())
        self._state.commit(files=files, replaced=empty_replaced, summary=summary)


class IncrementalZoneSummary:
    """A zone summary stored as running sums, so new files merge in without rereading old ones.

    The sums and the list of merged files are committed atomically, so each file is counted
    exactly once even if it is submitted repeatedly.
    """

    _SUMS = schemas.struct(
        trips=LONG,
        tipped_trips=LONG,
        known_tips=LONG,
        tip_total=DOUBLE,
        file_count=LONG,
    )

    def __init__(self, spark: SparkSession, folder: str):
        self._state = Snapshots(
            spark,
            f"{folder}/merged_zone_summary",
            merged=schemas.struct(source_file=STRING, delivered_at=TIMESTAMP_NTZ),
            sums=schemas.struct(
                *schemas.ZONE_COLUMNS, *self._SUMS, last_delivered_at=TIMESTAMP_NTZ
            ),
        )

    def merge(
        self,
        data: TripData,
        candidate_files: DataFrame | None = None,
        files_per_step: int = FILES_PER_BATCH,
    ) -> None:
        """Merge the files that have not been merged yet, oldest delivery first.

        `candidate_files` restricts the run to a subset of `data.files`.
        """
        candidate_files = data.files if candidate_files is None else candidate_files

        def get_pending_files() -> DataFrame:
            new_files = candidate_files.join(
                self._state.read("merged"), "source_file", "left_anti"
            )
            return new_files.orderBy("delivered_at", "source_file")

        for batch in _iter_pending_batches(get_pending_files, files_per_step):
            batch_files = candidate_files.select("source_file", "delivered_at")
            batch_files = batch_files.where(F.col("source_file").isin(_names(batch)))
            batch_sums = self._sums_by_file(data, _names(batch)).join(
                batch_files.withColumnRenamed("delivered_at", "last_delivered_at"),
                "source_file",
            )
            sums = (
                self._state.read("sums")
                .unionByName(batch_sums.drop("source_file"))
                .groupBy(*ZONE_KEY)
                .agg(
                    *(F.sum(name).alias(name) for name in self._SUMS.names),
                    F.max("last_delivered_at").alias("last_delivered_at"),
                )
            )
            self._state.commit(
                merged=self._state.read("merged").unionByName(batch_files), sums=sums
            )

    def read(self) -> DataFrame:
        """Return the zone summary of all files merged so far."""
        return self._state.read("sums").select(
            *ZONE_KEY,
            "trips",
            (F.col("tipped_trips") / F.col("trips")).alias("tip_rate"),
            F.try_divide("tip_total", "known_tips").alias("avg_tip_amount"),
            "file_count",
            "last_delivered_at",
        )

    @staticmethod
    def _sums_by_file(data: TripData, source_files: list[str]) -> DataFrame:
        trips = with_zone_names(
            clean_trips(data.trips_of(source_files)), data.lookup, ["pickup"]
        )
        return trips.groupBy(*ZONE_KEY, "source_file").agg(
            trip_count(),
            tipped_count(),
            F.count("tip_amount").alias("known_tips"),
            F.sum("tip_amount").alias("tip_total"),
            F.lit(1).alias("file_count"),
        )
