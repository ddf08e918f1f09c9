"""Read and write the artifact folder, which holds everything serving needs but no raw trips."""

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tipmeter import schemas
from tipmeter.config import HOUR_KEY, MONTH_KEY
from tipmeter.errors import ArtifactError
from tipmeter.runtime import filesystem
from tipmeter.runtime.concurrency import map_concurrently
from tipmeter.runtime.scratch import create_literal_df
from tipmeter.sources.csv_tables import read_csv_header, read_csv, write_csv
from tipmeter.sources.versions import VersionedFolder


@dataclass(frozen=True)
class CsvTableSpec:
    """Schema and sort order of a CSV artifact."""

    schema: StructType
    order: tuple[str, ...]


TABLES = {
    "monthly_summary": CsvTableSpec(schemas.MONTHLY_SUMMARY, MONTH_KEY),
    "hourly_summary": CsvTableSpec(schemas.HOURLY_SUMMARY, HOUR_KEY),
    "zone_summary": CsvTableSpec(schemas.ZONE_SUMMARY, ("taxi_type", "zone_rank")),
    "zone_options": CsvTableSpec(schemas.ZONE_OPTIONS, ("borough", "zone")),
    "sample_rows": CsvTableSpec(schemas.SAMPLE_ROWS, ("sample_no",)),
}
METRICS = "metrics"
NOTES = "dataset_notes"


@dataclass(frozen=True)
class ArtifactFolder:
    """Reader and writer for a folder of artifacts.

    Writes overwrite existing artifacts. Reads validate the artifact and raise an `ArtifactError`
    naming it on failure.
    """

    spark: SparkSession
    path: str

    def write_tables(self, tables: Mapping[str, DataFrame]) -> None:
        def write_table(name: str) -> None:
            df = tables[name].select(*TABLES[name].schema.names)
            write_csv(df.orderBy(*TABLES[name].order), f"{self.path}/{name}.csv")

        map_concurrently(self.spark, write_table, tables)

    def read_table(self, name: str) -> DataFrame:
        schema = TABLES[name].schema
        with self._reading(name, "csv") as path:
            if (header := read_csv_header(self.spark, path)) != schema.names:
                raise ArtifactError(
                    name, f"has the columns {header}, not {schema.names}"
                )
            df = read_csv(self.spark, path, schema)
            _force_full_parse(df)
        return df

    def read_tables(self, names: Iterable[str] = tuple(TABLES)) -> dict[str, DataFrame]:
        return map_concurrently(self.spark, self.read_table, names)

    def write_metrics(self, metrics_df: DataFrame) -> None:
        """Write the metrics (one row per service) as a single JSON object keyed by service."""
        metrics_by_service = {
            row.taxi_type: {name: row[name] for name in schemas.METRICS.names}
            for row in metrics_df.collect()
        }
        text = json.dumps(dict(sorted(metrics_by_service.items())), indent=2)
        filesystem.write_text(self.spark, f"{self.path}/{METRICS}.json", text + "\n")

    def read_metrics(self) -> DataFrame:
        with self._reading(METRICS, "json") as path:
            payload = json.loads(filesystem.read_text(self.spark, path))
        if not (
            isinstance(payload, dict)
            and all(map(_matches_metrics_schema, payload.values()))
        ):
            raise ArtifactError(
                METRICS, f"does not give {schemas.METRICS.names} per service"
            )
        rows = [
            {"taxi_type": service, **metrics} for service, metrics in payload.items()
        ]
        schema = schemas.struct(
            *schemas.struct(taxi_type=schemas.STRING), *schemas.METRICS
        )
        return create_literal_df(self.spark, rows, schema)

    def write_notes(self, text: str) -> None:
        filesystem.write_text(self.spark, f"{self.path}/{NOTES}.md", text)

    def read_notes(self) -> str:
        with self._reading(NOTES, "md") as path:
            return filesystem.read_text(self.spark, path)

    @contextmanager
    def _reading(self, name: str, extension: str) -> Iterator[str]:
        path = f"{self.path}/{name}.{extension}"
        if not filesystem.exists(self.spark, path):
            raise ArtifactError(name, f"is missing: there is no {path}")
        try:
            yield path
        except (PySparkException, Py4JJavaError, ValueError) as error:
            raise ArtifactError(name, f"is unreadable at {path}") from error


def open_artifacts(spark: SparkSession, folder: str) -> ArtifactFolder:
    """Open the latest completed build in `folder`, or the folder itself if it is unversioned."""
    return ArtifactFolder(spark, VersionedFolder(spark, folder).current() or folder)


def _matches_metrics_schema(metrics: object) -> bool:
    return (
        isinstance(metrics, dict)
        and set(metrics) == set(schemas.METRICS.names)
        and all(isinstance(value, int | float | None) for value in metrics.values())
    )


def _force_full_parse(df: DataFrame) -> None:
    df.write.format("noop").mode("overwrite").save()
