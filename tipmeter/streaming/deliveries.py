"""Streaming ingestion of trip files with schema drift.

A file stream has a fixed schema, so these streams track only the paths of incoming part files.
Each micro-batch then reads its files with the column types from their Parquet footers. If a file
lacks a required column, the batch fails before writing anything and succeeds once it is fixed.
"""

import uuid
from abc import abstractmethod

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tipmeter import schemas
from tipmeter.config import MONTH_KEY, Service
from tipmeter.operators.model_table import clean_trips, with_zone_names
from tipmeter.runtime import filesystem
from tipmeter.runtime.concurrency import map_concurrently
from tipmeter.runtime.scratch import create_literal_df
from tipmeter.schemas import INT, LONG, STRING
from tipmeter.sources.conform import require_input
from tipmeter.sources.parts import read_parts
from tipmeter.sources.snapshots import Snapshots
from tipmeter.sources.trip_data import TripData
from tipmeter.sources.trips import (
    FIRST_EDITION,
    OPTIONAL_COLUMNS,
    normalize_trip_columns,
    require_unchanged_months,
)
from tipmeter.streaming.sinks import StreamingTable
from tipmeter.streaming.sources import assign_pickup_months

PARTS_PER_BATCH = 10_000

DELIVERED_TRIPS = schemas.struct(
    *schemas.struct(origin=STRING, trip_id=LONG, source_file=STRING, edition=INT),
    *(field for field in schemas.MODEL_TABLE if field.name != "trip_id"),
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_DELIVERY_SCHEMA = schemas.struct(*schemas.MONTHLY_FILES, origin=STRING, edition=INT)


class _PartStream(StreamingTable):
    """Watches a landing folder recursively and passes each batch of new part files to `_store`."""

    def __init__(
        self, spark: SparkSession, landing_path: str, folder: str, parts_per_batch: int
    ):
        require_input(spark, landing_path)
        options = {"maxFilesPerTrigger": parts_per_batch, "recursiveFileLookup": True}
        files_df = spark.readStream.load(
            landing_path, "binaryFile", _BINARY_FILE_SCHEMA, **options
        )
        super().__init__(files_df.select("path"), folder)

    @abstractmethod
    def _store(self, part_paths: list[str], batch_id: int) -> None:
        """Write a batch idempotently, since it may already be partly or fully written."""

    def _writer(self) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if part_paths := [row.path for row in batch_df.collect()]:
                self._store(part_paths, batch_id)

        return self._rows.writeStream.foreachBatch(process_batch)


class LatestDeliveryTable(_PartStream):
    """A service's training table, holding the latest delivery of each monthly file.

    Part files with an `edition` column belong to a reissue, and all others to the first delivery.
    Part files may arrive out of order, and a delivery may span batches. A newer delivery overwrites
    its month even if none of its trips pass cleaning, and an older delivery is ignored.

    The table is partitioned by service, month and batch. Writes are idempotent: a batch overwrites
    only its own output or the data it supersedes, and commits its delivery log last. `data`
    provides the file listing and the zone lookup; see `assign_pickup_months` for
    `listing_is_final`.
    """

    def __init__(
        self,
        landing_path: str,
        folder: str,
        service: Service,
        data: TripData,
        listing_is_final: bool = False,
        parts_per_batch: int = PARTS_PER_BATCH,
    ):
        super().__init__(data.spark, landing_path, folder, parts_per_batch)
        self._service = service
        self._data = data
        self._listing_is_final = listing_is_final
        self._record = Snapshots(
            data.spark, f"{folder}/deliveries", in_use=_DELIVERY_SCHEMA
        )
        require_unchanged_months(self.deliveries(), data.files)

    def read(self) -> DataFrame:
        if not self._record.exists():
            return create_literal_df(self._spark, [], DELIVERED_TRIPS)
        table_df = self._spark.read.schema(DELIVERED_TRIPS).parquet(self._table)
        return table_df.select(*DELIVERED_TRIPS.names)

    def deliveries(self) -> DataFrame:
        """Return each monthly file received so far, with its current `origin` and `edition`."""
        return self._record.read("in_use")

    def _store(self, part_paths: list[str], batch_id: int) -> None:
        trips_df = self._trips(part_paths)
        latest_delivery = F.max(F.struct("origin", "edition")).alias("newest")
        latest_df = trips_df.groupBy(*schemas.MONTHLY_FILES.names).agg(latest_delivery)
        incoming = latest_df.select(*schemas.MONTHLY_FILES.names, "newest.*").collect()
        current_by_file = {row.source_file: row for row in self.deliveries().collect()}
        pairs = [(row, current_by_file.get(row.source_file, row)) for row in incoming]
        to_append = [
            row
            for row, current in pairs
            if _delivery_sort_key(row) == _delivery_sort_key(current)
        ]
        to_replace = [
            row
            for row, current in pairs
            if _delivery_sort_key(row) > _delivery_sort_key(current)
        ]

        def write_trips(
            deliveries: list[Row], path: str, mode: str, *partition_by: str
        ) -> None:
            source_files = [row.source_file for row in deliveries]
            deliveries_df = create_literal_df(
                self._spark, [row.asDict() for row in deliveries], _DELIVERY_SCHEMA
            )
            df = trips_df.where(F.col("source_file").isin(source_files))
            df = df.join(
                F.broadcast(deliveries_df), _DELIVERY_SCHEMA.names, "left_semi"
            )
            df = with_zone_names(clean_trips(df), self._data.lookup)
            df = df.select(*DELIVERED_TRIPS.names, F.lit(batch_id).alias("batch"))
            writer = df.drop(*set(MONTH_KEY) - set(partition_by)).write.partitionBy(
                *partition_by, "batch"
            )
            writer.mode("overwrite").option("partitionOverwriteMode", mode).parquet(
                path
            )

        def overwrite_month(delivery: Row) -> None:
            partition = (
                f"taxi_type={delivery.taxi_type}/pickup_month={delivery.pickup_month}"
            )
            write_trips([delivery], f"{self._table}/{partition}", "static")

        map_concurrently(self._spark, overwrite_month, to_replace)
        if to_append:
            write_trips(to_append, self._table, "dynamic", *MONTH_KEY)
        updated_by_file = current_by_file | {
            row.source_file: row for row in to_append + to_replace
        }
        if updated_by_file != current_by_file:
            records = [row.asDict() for row in updated_by_file.values()]
            self._record.commit(
                in_use=create_literal_df(self._spark, records, _DELIVERY_SCHEMA)
            )

    def _trips(self, part_paths: list[str]) -> DataFrame:
        schema = schemas.struct(*schemas.service_trips(self._service), edition=INT)
        df = read_parts(self._spark, part_paths, schema, (*OPTIONAL_COLUMNS, "edition"))
        delivery_columns = {
            "origin": F.when(F.isnull("edition"), "first").otherwise("reissue"),
            "edition": F.coalesce("edition", F.lit(FIRST_EDITION)),
        }
        df = normalize_trip_columns(df, self._service).withColumns(delivery_columns)
        return assign_pickup_months(
            df, self._data.files, self._data.year, self._listing_is_final
        )


class ConformedLandingZone(_PartStream):
    """Copies a service's incoming part files to `<folder>/<service>`, cast to the standard schema.

    `folder` can then be the landing zone for `read_trip_streams`, and so for every streaming table.
    Each batch is published atomically and exactly once on any file system with atomic folder
    renames.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_path: str,
        folder: str,
        service: Service,
        parts_per_batch: int = PARTS_PER_BATCH,
    ):
        super().__init__(
            spark, landing_path, f"{folder}/_{service.name}", parts_per_batch
        )
        self._table = f"{folder}/{service.name}"
        self._schema = schemas.service_trips(service)
        if not filesystem.exists(spark, self._table):
            filesystem.ManagedFolder(spark, self._table)

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            self._table, recursiveFileLookup=True
        )

    def _store(self, part_paths: list[str], batch_id: int) -> None:
        batch_path = f"{self._table}/batch-{batch_id}"
        if filesystem.exists(self._spark, batch_path):
            return
        df = read_parts(self._spark, part_paths, self._schema, OPTIONAL_COLUMNS)
        # Readers ignore names that start with an underscore, which hides the staging folder.
        staging_folder = filesystem.ManagedFolder(
            self._spark, f"{self._table}/_{uuid.uuid4().hex}"
        )
        try:
            df.write.mode("append").parquet(staging_folder.path)
            staging_folder.publish_as(batch_path)
        finally:
            staging_folder.remove()


def _delivery_sort_key(delivery: Row) -> tuple[bool, int]:
    """Return a sort key that orders a file's deliveries from oldest to newest."""
    return delivery.origin == "reissue", delivery.edition
