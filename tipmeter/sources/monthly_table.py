"""Trip-level Parquet tables, partitioned by service and month."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tipmeter.config import MONTH_KEY
from tipmeter.runtime import filesystem
from tipmeter.runtime.scratch import create_literal_df
from tipmeter.runtime.session import CONCURRENT_WRITERS_CONF, preferring

# Partition key values: (taxi_type, pickup_month).
MonthPartition = tuple[str, int]


def month_partition_filter(partitions: Iterable[MonthPartition]) -> Column:
    """Build a predicate on service and month that allows partition pruning."""
    return F.concat_ws("/", *MONTH_KEY).isin(
        [f"{service}/{month}" for service, month in partitions]
    )


@dataclass(frozen=True)
class MonthlyTable:
    """A Parquet table partitioned by service and month, so reads can prune on either.

    Writes do not shuffle. Input splits already align with the monthly files, and repartitioning
    to one task per month would make the largest month a straggler in every job.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the entire table with `rows` and return the table read back from storage."""
        self._overwrite(rows, "static")
        return self.read()

    def replace_months(
        self, rows: DataFrame, partitions: Iterable[MonthPartition]
    ) -> None:
        """Overwrite the given partitions with `rows`, leaving other partitions unchanged."""
        stale_partitions = {
            partition
            for partition in partitions
            if filesystem.exists(self.spark, self._folder(*partition))
        }
        if stale_partitions:
            stale_partitions -= set(
                map(tuple, rows.select(*MONTH_KEY).distinct().collect())
            )
        self._overwrite(rows, "dynamic")
        # Dynamic partition overwrite skips partitions that get no rows, so clear them explicitly.
        self.empty_months(stale_partitions)

    def empty_months(self, partitions: Iterable[MonthPartition]) -> None:
        for partition in partitions:
            empty_df = create_literal_df(self.spark, [], self.schema).drop(*MONTH_KEY)
            empty_df.write.mode("overwrite").parquet(self._folder(*partition))

    def _folder(self, taxi_type: str, pickup_month: int) -> str:
        return f"{self.path}/taxi_type={taxi_type}/pickup_month={pickup_month}"

    def _overwrite(self, rows: DataFrame, mode: str) -> None:
        writer = rows.select(*self.schema.names).write.partitionBy(*MONTH_KEY)
        with preferring(rows.sparkSession, CONCURRENT_WRITERS_CONF):
            writer.mode("overwrite").option("partitionOverwriteMode", mode).parquet(
                self.path
            )
