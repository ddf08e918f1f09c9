"""Streaming tables built from the stream of prediction requests.

A retry can arrive at any time after the original request, so request IDs are never evicted from
the state store.
"""

from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipmeter import schemas
from tipmeter.config import SERVICE_NAMES
from tipmeter.models.hurdle import HurdleModel
from tipmeter.models.scoring import score_requests
from tipmeter.operators.requests import request_features, with_boroughs
from tipmeter.streaming.sinks import DerivedTable, StreamingTable, UpsertTable

OTHER_SERVICE = "other"


def deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate requests by `request_id`.

    Streaming deduplication shuffles every row before dropping any, so a client stuck in a retry
    loop would skew the load onto one task. A stateless map-side step therefore drops duplicates
    within each Arrow batch before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["request_id"]
            yield batch.take(pc.index_in(pc.unique(ids), ids))

    return requests_df.mapInArrow(
        deduplicate_batches, requests_df.schema
    ).dropDuplicates(["request_id"])


def build_prediction_stream(
    requests_df: DataFrame,
    options_df: DataFrame,
    folder: str,
    models: Mapping[str, HurdleModel],
) -> StreamingTable:
    """Build a table with one row per request: its `status` and, if that is 'ok', its scores.

    Requests are deduplicated first, so retries are not scored again.
    """
    columns = (
        "request_id",
        "requested_at",
        "taxi_type",
        "status",
        *schemas.SCORES.names,
    )

    def score_batch(features_df: DataFrame) -> DataFrame:
        return score_requests(features_df, models).together().select(*columns)

    new_requests_df = request_features(deduplicate_requests(requests_df), options_df)
    return DerivedTable(new_requests_df, folder, score_batch, large_state=True)


def build_demand_stream(
    requests_df: DataFrame, options_df: DataFrame, folder: str
) -> StreamingTable:
    """Build a table of exact request and retry counts per day, service and pickup borough."""
    key = ("request_date", "service", "pickup_borough")
    taxi_type = F.col("taxi_type")
    events_df = with_boroughs(requests_df, options_df, ["pickup"]).select(
        "request_id",
        F.col("requested_at").cast("date").alias("request_date"),
        F.when(taxi_type.isin(*SERVICE_NAMES), taxi_type)
        .otherwise(OTHER_SERVICE)
        .alias("service"),
        "pickup_borough",
    )
    distinct_count = F.count_if("is_first")
    total_count = F.count_if(~F.col("is_first"))
    counts_df = (
        deduplicate_requests(events_df)
        .withColumn("is_first", F.lit(True))
        .unionByName(events_df.withColumn("is_first", F.lit(False)))
        .groupBy(*key)
        .agg(
            distinct_count.alias("requests"),
            (total_count - distinct_count).alias("retries"),
        )
    )
    return UpsertTable(counts_df, folder, key, large_state=True)
