"""Read raw trips and the zone lookup from a folder in the warehouse or download layout."""

from abc import ABC, abstractmethod
from collections.abc import Collection
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tipmeter import schemas
from tipmeter.config import SERVICE_NAMES, SERVICES, YEAR, Service
from tipmeter.errors import InputError
from tipmeter.operators.reshape import union_all
from tipmeter.runtime import filesystem
from tipmeter.runtime.concurrency import map_concurrently, run_concurrently
from tipmeter.runtime.scratch import create_literal_df
from tipmeter.sources.conform import require_input
from tipmeter.sources.monthly_files import read_monthly_files
from tipmeter.sources.parts import read_parquet
from tipmeter.sources.trips import (
    select_monthly_files,
    read_trip_table,
    with_file_month,
)
from tipmeter.sources.zones import read_lookup_csv, read_lookup_table

_MAX_FILES_IN_FILTER = 1000


class TripData(ABC):
    """Input datasets for one year, each loaded and validated lazily on first access."""

    def __init__(self, spark: SparkSession, folder: str, year: int = YEAR):
        self.spark = spark
        self.folder = folder
        self.year = year

    @property
    @abstractmethod
    def listing(self) -> DataFrame:
        """All delivered files, with `file_name` and `delivered_at` columns."""

    @property
    @abstractmethod
    def lookup(self) -> DataFrame:
        """The zone lookup table, with missing names as null."""

    @abstractmethod
    def service_rows(self, service: Service) -> DataFrame:
        """Return a service's raw rows with normalized column names."""

    @cached_property
    def files(self) -> DataFrame:
        """The year's monthly files, each with its service and month."""
        return select_monthly_files(self.listing, self.year)

    @cached_property
    def delivered_rows(self) -> DataFrame:
        """Raw rows for all services, including rows from unrecognized files."""
        return union_all(
            map_concurrently(self.spark, self.service_rows, SERVICES).values()
        )

    @cached_property
    def trips(self) -> DataFrame:
        """Raw rows from the year's monthly files, with `pickup_month` added.

        NaN values are left as is, because rewriting a column would prevent predicate pushdown.
        """
        raw_df, files_df = run_concurrently(
            self.spark, lambda: self.delivered_rows, lambda: self.files
        )
        return with_file_month(raw_df, files_df)

    def trips_of(self, source_files: Collection[str]) -> DataFrame:
        """Return trips from the given monthly files without reading rows from other files."""
        return self.trips.where(F.col("source_file").isin(list(source_files)))

    def trips_in(self, month_filter: Column) -> DataFrame:
        """Return trips whose `pickup_month` satisfies `month_filter`.

        The month comes from a join, so the predicate cannot be pushed down. Rewriting it as a
        filter on file names lets the scan skip the other months.
        """
        matching_files = self.files.where(month_filter).take(_MAX_FILES_IN_FILTER + 1)
        if len(matching_files) > _MAX_FILES_IN_FILTER:
            return self.trips.where(month_filter)
        return self.trips_of([file.source_file for file in matching_files])


class WarehouseTripData(TripData):
    """Warehouse layout: `<service>_trips`, `trip_files` and `zone_lookup`, each `.parquet`."""

    TABLES = (*(f"{name}_trips" for name in SERVICE_NAMES), "trip_files")

    @cached_property
    def listing(self) -> DataFrame:
        return read_parquet(
            self.spark, f"{self.folder}/trip_files.parquet", schemas.FILE_LISTING
        )

    @cached_property
    def lookup(self) -> DataFrame:
        return read_lookup_table(self.spark, f"{self.folder}/zone_lookup.parquet")

    def service_rows(self, service: Service) -> DataFrame:
        return read_trip_table(
            self.spark, f"{self.folder}/{service.name}_trips.parquet", service
        )


class DownloadedTripData(TripData):
    """Download layout: `<service>_tripdata_<year>-<month>.parquet` and `taxi_zone_lookup.csv`."""

    @cached_property
    def listing(self) -> DataFrame:
        entries = filesystem.list_folder(self.spark, self.folder)
        rows = [
            {"file_name": entry.name, "delivered_at": entry.modified_at}
            for entry in entries
        ]
        return create_literal_df(self.spark, rows, schemas.FILE_LISTING)

    @cached_property
    def lookup(self) -> DataFrame:
        return read_lookup_csv(self.spark, f"{self.folder}/taxi_zone_lookup.csv")

    def service_rows(self, service: Service) -> DataFrame:
        return self._read(service, self._taken)

    def trips_of(self, source_files: Collection[str]) -> DataFrame:
        selected_files = [
            file for file in self._taken if file.source_file in source_files
        ]
        return with_file_month(
            union_all(self._read(service, selected_files) for service in SERVICES),
            self.files,
        )

    @cached_property
    def _taken(self) -> list[Row]:
        if file_rows := self.files.collect():
            return file_rows
        raise InputError(
            f"{self.folder} has neither trip tables nor monthly files of {self.year}"
        )

    def _read(self, service: Service, files: list[Row]) -> DataFrame:
        service_files = [file for file in files if file.taxi_type == service.name]
        month_by_file = {file.source_file: file.pickup_month for file in service_files}
        return read_monthly_files(self.spark, self.folder, month_by_file, service)


def open_trip_data(spark: SparkSession, folder: str, year: int = YEAR) -> TripData:
    """Detect the data folder's layout and return the matching `TripData` implementation."""
    require_input(spark, folder)
    if any(
        filesystem.exists(spark, f"{folder}/{table}.parquet")
        for table in WarehouseTripData.TABLES
    ):
        return WarehouseTripData(spark, folder, year)
    return DownloadedTripData(spark, folder, year)
