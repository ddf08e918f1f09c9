"""Service definitions, feature lists and business constants shared by all jobs."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Service:
    """A taxi service and the service-specific parts of its trip file schema."""

    name: str
    time_prefix: str
    extra_columns: tuple[str, ...]


YELLOW = Service("yellow", time_prefix="tpep_", extra_columns=("airport_fee",))
GREEN = Service("green", time_prefix="lpep_", extra_columns=("trip_type", "ehail_fee"))
SERVICES = (YELLOW, GREEN)
SERVICE_NAMES = tuple(service.name for service in SERVICES)

YEAR = 2025
SEED = 42

# Maximum number of trips sampled per monthly file for the capped training table.
SAMPLE_CAPS = {"yellow": 30_000, "green": 12_000}

# Validation month. Earlier months form the training set and later months the test set.
VALID_MONTH = 10

# payment_type codes. Meters record tips for card payments only.
CARD_PAYMENT = 1
CASH_PAYMENT = 2

MAX_DURATION_MINUTES = 180

# Placeholder for a missing name, flag or passenger count.
UNKNOWN = "Unknown"

# Minimum trip count for a zone to appear in top-zone rankings.
ESTABLISHED_ZONE_MIN_TRIPS = 100

# Default borough for maps and leaderboards.
CENTRAL_BOROUGH = "Corvane"

# A probability at or above this threshold is classified as tipped.
DECISION_THRESHOLD = 0.5

# Model inputs, in feature vector order.
NUMERIC_FEATURES = (
    "pickup_hour",
    "pickup_weekday",
    "pickup_month",
    "trip_distance",
    "fare_amount",
    "trip_duration_minutes",
)
CATEGORICAL_FEATURES = (
    "vendor_id",
    "passenger_bucket",
    "ratecode",
    "store_and_fwd_flag",
    "pickup_borough",
    "pickup_zone",
    "dropoff_borough",
    "dropoff_zone",
)
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES

# Numeric features that measure the ride itself, excluding calendar features.
RIDE_SIZE_FEATURES = ("trip_distance", "fare_amount", "trip_duration_minutes")

# Model stages: the classifier predicts whether a trip is tipped, the regressor how much if so.
CLASSIFIER = "classifier"
REGRESSOR = "regressor"
STAGES = (CLASSIFIER, REGRESSOR)

MONTH_KEY = ("taxi_type", "pickup_month")
HOUR_KEY = ("taxi_type", "pickup_hour")
ZONE_KEY = ("taxi_type", "pickup_borough", "pickup_zone")
