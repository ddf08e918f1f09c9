"""Transformations that build the training table from raw trips."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipmeter import schemas
from tipmeter.config import UNKNOWN
from tipmeter.functions import features
from tipmeter.functions.casts import nan_to_null
from tipmeter.functions.cleaning import is_clean
from tipmeter.operators.joins import join_lookup

# Maps each trip endpoint to its location id column.
LOCATION_ID_COLUMNS = {"pickup": "pulocationid", "dropoff": "dolocationid"}


def clean_trips(raw_trips: DataFrame) -> DataFrame:
    """Keep the trips that pass the cleaning rules and add all features except the zone names."""
    tip = nan_to_null("tip_amount")
    return raw_trips.where(is_clean()).withColumns(
        {
            "pickup_hour": F.hour("pickup_datetime"),
            "pickup_weekday": F.weekday("pickup_datetime"),
            "trip_duration_minutes": features.duration_minutes(),
            "vendor_id": features.code_to_category("vendorid", features.MISSING_VENDOR),
            "passenger_bucket": features.passenger_bucket(),
            "ratecode": features.code_to_category(
                "ratecodeid", features.MISSING_RATECODE
            ),
            "store_and_fwd_flag": features.text_or_unknown("store_and_fwd_flag"),
            "month_split": features.month_split(),
            "tip_amount": tip,
            "tip_given": features.tip_given(tip),
            "log_tip_amount": features.log_tip(tip),
        }
    )


def with_zone_names(
    trips: DataFrame,
    lookup: DataFrame,
    endpoints: Sequence[str] = tuple(LOCATION_ID_COLUMNS),
) -> DataFrame:
    """Add `<endpoint>_borough` and `<endpoint>_zone`, filling missing values with 'Unknown'."""
    zone_names = lookup.select("location_id", "borough", "zone")
    for endpoint in endpoints:
        name_cols = [f"{endpoint}_borough", f"{endpoint}_zone"]
        joined = join_lookup(
            trips,
            zone_names.toDF(LOCATION_ID_COLUMNS[endpoint], *name_cols),
            [LOCATION_ID_COLUMNS[endpoint]],
        )
        trips = joined.fillna(UNKNOWN, name_cols)
    return trips


def training_rows(cleaned: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add zone names to cleaned trips, or a sample of them, and select the training columns."""
    return with_zone_names(cleaned, lookup).select(*schemas.MODEL_TABLE.names)


def model_table(raw_trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Build one row of features and targets per clean trip from batch or streaming input."""
    return training_rows(clean_trips(raw_trips), lookup)
