"""Streaming table sinks with exactly-once semantics across restarts."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tipmeter.runtime import filesystem
from tipmeter.runtime.concurrency import map_concurrently
from tipmeter.runtime.scratch import create_literal_df, write_and_reload, work_folder
from tipmeter.runtime.session import ROCKSDB_STATE_STORE_CONF, preferring
from tipmeter.sources.snapshots import Snapshots, upsert
from tipmeter.sources.versions import VersionedFolder


class StreamingTable(ABC):
    """A stream that writes to `<folder>/table` and checkpoints to `<folder>/progress`.

    Set `large_state` if the state grows with the number of rows, not just with zones or dates.
    The query then uses the RocksDB state store, unless the session already configures a provider.
    """

    def __init__(self, rows: DataFrame, folder: str, large_state: bool = False):
        self._spark = rows.sparkSession
        self._rows = rows
        self._table = f"{folder}/table"
        self._progress = f"{folder}/progress"
        self._large_state = large_state

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Return the stream writer, which must be idempotent because batches can be replayed."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Run from the checkpoint, at an `interval` such as '1 minute' or else until caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self._writer()
            .option("checkpointLocation", self._progress)
            .trigger(**trigger)
        )
        # A streaming query copies the session config when it starts.
        with preferring(
            self._spark, ROCKSDB_STATE_STORE_CONF if self._large_state else {}
        ):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process everything that has arrived since the last run, stop, and return the table."""
        self.start().awaitTermination()
        return self.read()


class AppendOnlyTable(StreamingTable):
    """Appends rows to Parquet. The sink's metadata log hides files from uncommitted batches."""

    def __init__(
        self,
        rows: DataFrame,
        folder: str,
        partition_by: Sequence[str] = (),
        large_state: bool = False,
    ):
        super().__init__(rows, folder, large_state)
        self._partition_by = partition_by

    def read(self) -> DataFrame:
        table_df = self._spark.read.schema(self._rows.schema).parquet(self._table)
        return table_df.select(*self._rows.columns)

    def _writer(self) -> DataStreamWriter:
        writer = self._rows.writeStream.format("parquet").option("path", self._table)
        return writer.partitionBy(*self._partition_by)


class DerivedTable(StreamingTable):
    """Applies `transform` to each micro-batch and appends the result as one partition.

    The batch is materialized first, so `transform` can branch without duplicating the stream's
    state. A partition becomes visible once its batch is committed; until then, retries rewrite it.
    """

    def __init__(
        self,
        rows: DataFrame,
        folder: str,
        transform: Callable[[DataFrame], DataFrame],
        large_state: bool = False,
    ):
        super().__init__(rows, folder, large_state)
        self._derive = transform
        self._finished = VersionedFolder(self._spark, f"{folder}/finished", slots=2)

    def read(self) -> DataFrame:
        if not (batch_count := self._finished_batches()):
            return self._derive(create_literal_df(self._spark, [], self._rows.schema))
        return (
            self._spark.read.parquet(self._table)
            .where(F.col("batch") < batch_count)
            .drop("batch")
        )

    def _writer(self) -> DataStreamWriter:
        return self._rows.writeStream.foreachBatch(self._append)

    def _append(self, rows: DataFrame, batch_id: int) -> None:
        with work_folder(self._spark, "batch") as temp_folder:
            # Materialize replayed batches too, because evaluating a batch commits its state.
            rows = write_and_reload(rows, f"{temp_folder}/rows")
            if batch_id >= self._finished_batches():
                write_and_reload(self._derive(rows), f"{self._table}/batch={batch_id}")
                with self._finished.writing() as commit_path:
                    filesystem.write_text(
                        self._spark, f"{commit_path}/batches", str(batch_id + 1)
                    )

    def _finished_batches(self) -> int:
        commit_path = self._finished.current()
        return (
            int(filesystem.read_text(self._spark, f"{commit_path}/batches"))
            if commit_path
            else 0
        )


class UpsertTable(StreamingTable):
    """Upserts the groups that each micro-batch updates in a streaming aggregation.

    Update mode emits the full new values of each changed group, so replays are idempotent.
    """

    def __init__(
        self,
        rows: DataFrame,
        folder: str,
        key: Sequence[str],
        large_state: bool = False,
    ):
        super().__init__(rows, folder, large_state)
        self._key = key
        self._snapshots = Snapshots(self._spark, self._table, rows=rows.schema)

    def read(self) -> DataFrame:
        return self._snapshots.read("rows")

    def _writer(self) -> DataStreamWriter:
        return self._rows.writeStream.outputMode("update").foreachBatch(self._upsert)

    def _upsert(self, updates_df: DataFrame, _batch_id: int) -> None:
        self._snapshots.commit(rows=upsert(self.read(), updates_df, self._key))


class MonthPartitionedUpsertTable(UpsertTable):
    """An upsert table for data that grows over time. A batch rewrites only the affected months.

    The last key column must be a date or a wall-clock timestamp. Each month partition is committed
    separately; a batch that fails between commits is replayed.
    """

    def read(self) -> DataFrame:
        month_folders = filesystem.list_folder(self._spark, self._table)
        return self._read_months(entry.name for entry in month_folders)

    def _read_months(self, months: Iterable[str]) -> DataFrame:
        """Read the given month partitions in a single scan."""
        paths = [path for month in months if (path := self._month(month).path("rows"))]
        if not paths:
            return create_literal_df(self._spark, [], self._rows.schema)
        return self._spark.read.schema(self._rows.schema).parquet(*paths)

    def _upsert(self, updates_df: DataFrame, _batch_id: int) -> None:
        month_column = F.concat_ws("-", F.year(self._key[-1]), F.month(self._key[-1]))
        with work_folder(self._spark, "changes") as temp_folder:
            updates_df = write_and_reload(updates_df, f"{temp_folder}/rows")
            affected_months = [
                row[0] for row in updates_df.select(month_column).distinct().collect()
            ]
            merged_df = upsert(
                self._read_months(affected_months), updates_df, self._key
            )
            merged_df = write_and_reload(merged_df, f"{temp_folder}/merged")

            def commit_month(month: str) -> None:
                self._month(month).commit(rows=merged_df.where(month_column == month))

            map_concurrently(self._spark, commit_month, affected_months)

    def _month(self, month: str) -> Snapshots:
        return Snapshots(self._spark, f"{self._table}/{month}", rows=self._rows.schema)
