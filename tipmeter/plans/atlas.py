"""Publish citywide tip maps along with a catalog of their display metadata."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipmeter.errors import InputError
from tipmeter.operators import maps
from tipmeter.runtime.scratch import write_and_reload
from tipmeter.sources.artifacts import open_artifacts
from tipmeter.sources.versions import VersionedFolder
from tipmeter.sources.zones import read_shapes

logger = logging.getLogger(__name__)

# Retain the previous version so in-flight readers can finish after a new one is published.
_MAX_RETAINED_VERSIONS = 2
_MAX_BOROUGHS_IN_WARNING = 20
_BOROUGH_KEY = ["taxi_type", "pickup_borough"]


class MapCatalog:
    """A versioned folder with one map per service, borough and metric, replaced atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._editions = VersionedFolder(spark, folder, _MAX_RETAINED_VERSIONS)

    def publish(self, artifact_folder: str, shapes_path: str) -> DataFrame:
        """Build all maps from a saved zone summary and the zone geometry, and return the catalog.

        Boroughs with trips but no markers are logged as warnings and listed by `unmapped_boroughs`.
        """
        zones = open_artifacts(self._spark, artifact_folder).read_table("zone_summary")
        outlines = maps.feature_outlines(read_shapes(self._spark, shapes_path))
        with self._editions.writing() as path:
            markers = maps.city_markers(zones, maps.zone_centroids(outlines))
            catalog = write_and_reload(
                maps.map_catalog(write_and_reload(markers, f"{path}/markers")),
                f"{path}/catalog",
            )
            boroughs = zones.groupBy(*_BOROUGH_KEY).agg(F.sum("trips").alias("trips"))
            unmapped = write_and_reload(
                boroughs.join(catalog, _BOROUGH_KEY, "left_anti"), f"{path}/unmapped"
            )
        for borough in unmapped.orderBy(F.desc("trips")).take(_MAX_BOROUGHS_IN_WARNING):
            logger.warning("There is no %s map of %s, which has %d trips", *borough)
        return catalog

    def catalog(self) -> DataFrame:
        """Return one row per map, with its center, legend and `is_default` flag."""
        return self._read("catalog")

    def unmapped_boroughs(self) -> DataFrame:
        """Return each service's boroughs that have no zone geometry, with their trip counts."""
        return self._read("unmapped")

    def markers(
        self, service: str, metric: str, borough: str | None = None
    ) -> DataFrame:
        """Return the markers of one map, using the catalog's default borough if none is given."""
        borough_filter = (
            F.col("is_default")
            if borough is None
            else F.col("pickup_borough") == borough
        )
        service_metric_filter = (F.col("taxi_type") == service) & (
            F.col("metric") == metric
        )
        entry = self.catalog().where(service_metric_filter & borough_filter).first()
        if entry is None:
            raise InputError(
                f"There is no {service} map of {metric} in {borough or 'any borough'}"
            )
        in_borough = F.col("pickup_borough") == entry.pickup_borough
        return self._read("markers").where(service_metric_filter & in_borough)

    def _read(self, table_name: str) -> DataFrame:
        if (current_path := self._editions.current()) is None:
            raise InputError(f"No maps have been published to {self._editions.folder}")
        return self._spark.read.parquet(f"{current_path}/{table_name}")
