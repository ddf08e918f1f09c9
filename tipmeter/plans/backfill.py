"""Backfill the training table and its monthly summary when files arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipmeter import schemas
from tipmeter.config import MONTH_KEY
from tipmeter.functions.features import month_split
from tipmeter.functions.measures import trip_count
from tipmeter.operators.summaries import monthly_summary
from tipmeter.plans.incremental import ResumableBuild
from tipmeter.sources.monthly_table import month_partition_filter
from tipmeter.sources.snapshots import Snapshots
from tipmeter.sources.trip_data import TripData
from tipmeter.sources.trips import is_late

_FILE_KEY = ["taxi_type", "source_file"]
_FILE_MONTH_SCHEMA = schemas.MONTHLY_FILES
_FILE_STATE_SCHEMA = schemas.struct(
    *_FILE_MONTH_SCHEMA, is_late=schemas.BOOLEAN, month_before=schemas.INT
)


class BackfilledTable:
    """The training table and its monthly summary, synced with the file listing on each update.

    A file's month is its position in name order, so a late-arriving file shifts all later files,
    some of them into another split. The affected partitions are rebuilt from their raw files,
    which is safe to retry after an interruption. Other partitions are neither read nor written.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._build = ResumableBuild(spark, folder)
        self.table = self._build.table
        self._state = Snapshots(
            spark,
            f"{folder}/summarised",
            files=_FILE_STATE_SCHEMA,
            summary=schemas.MONTHLY_SUMMARY,
        )

    def update(self, data: TripData) -> None:
        """Load new files, rebuild shifted ones and drop removed ones; otherwise do nothing."""
        self._build.run(data)
        previous_files = self._state.read("files")
        file_months = previous_files.select(*_FILE_MONTH_SCHEMA.names).union(
            data.files.select(*_FILE_MONTH_SCHEMA.names)
        )
        changed_files = (
            file_months.groupBy(*_FILE_MONTH_SCHEMA.names)
            .count()
            .where(F.col("count") == 1)
        )
        changed_months = set(map(tuple, changed_files.select(*MONTH_KEY).collect()))
        if not changed_months:
            return
        refreshed = monthly_summary(
            self.table.read().where(month_partition_filter(changed_months))
        )
        previous_months = previous_files.select(
            *_FILE_KEY, F.col("pickup_month").alias("month_before")
        )
        self._state.commit(
            files=data.files.withColumn("is_late", is_late()).join(
                previous_months, _FILE_KEY, "left"
            ),
            summary=self.summary()
            .where(~month_partition_filter(changed_months))
            .unionByName(refreshed),
        )

    def summary(self) -> DataFrame:
        """Return the stored monthly summary."""
        return self._state.read("summary")

    def report(self) -> DataFrame:
        """Return each file's month and split before and after the last change, with measures."""
        trip_counts = self.table.read().groupBy(*MONTH_KEY).agg(trip_count())
        return (
            self._state.read("files")
            .join(trip_counts, list(MONTH_KEY), "left")
            .join(self.summary().drop("trips"), list(MONTH_KEY), "left")
            .select(
                *_FILE_KEY,
                "is_late",
                "month_before",
                month_split("month_before").alias("split_before"),
                "pickup_month",
                month_split().alias("month_split"),
                *schemas.TIP_MEASURES.names,
                "avg_fare_amount",
            )
            .fillna(0, ["trips"])
        )
