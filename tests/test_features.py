"""Edge-case tests for cleaning rules, derived features and display formats."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import NAN, make_df, make_raw_trips_df, make_trip
from tipmeter.functions import scores
from tipmeter.operators.model_table import clean_trips
from tipmeter.operators.summaries import monthly_summary, top_zones

FEATURE_CASES = {
    "trip_duration_minutes": [
        (make_trip(minutes=0.5), 0.5),
        (make_trip(minutes=240), 180.0),
        (make_trip(minutes=80, pickup_datetime=datetime(2025, 3, 9, 1, 50)), 80.0),
        (make_trip(minutes=45, pickup_datetime=datetime(2025, 3, 9, 2, 30)), 45.0),
    ],
    "pickup_hour": [
        (make_trip(pickup_datetime=datetime(2025, 3, 9, 2, 30)), 2),
        (make_trip(pickup_datetime=datetime(2025, 1, 12, 23, 59)), 23),
    ],
    "pickup_weekday": [
        (make_trip(pickup_datetime=datetime(2025, 1, 6)), 0),
        (make_trip(pickup_datetime=datetime(2025, 1, 12, 23, 59)), 6),
    ],
    "vendor_id": [(make_trip(vendorid=None), "-1"), (make_trip(vendorid=2), "2")],
    "ratecode": [(make_trip(ratecodeid=None), "99"), (make_trip(ratecodeid=99), "99")],
    "store_and_fwd_flag": [
        (make_trip(store_and_fwd_flag=flag), expected)
        for flag, expected in [
            (None, "Unknown"),
            ("", "Unknown"),
            ("y", "y"),
            ("N ", "N "),
        ]
    ],
    "passenger_bucket": [
        *(
            (make_trip(passenger_count=count), "Unknown")
            for count in (None, NAN, -2.0, 0.0, 0.5)
        ),
        (make_trip(passenger_count=2.7), "2"),
        (make_trip(passenger_count=5.9), "5"),
        *((make_trip(passenger_count=count), "6+") for count in (6.0, 9.0, math.inf)),
    ],
    "tip_given": [
        (make_trip(tip_amount=0.01), 1),
        *((make_trip(tip_amount=tip), 0) for tip in (0.0, -1.0, None, NAN)),
    ],
    "log_tip_amount": [
        (make_trip(tip_amount=3.0), pytest.approx(math.log(4))),
        *((make_trip(tip_amount=tip), 0.0) for tip in (0.0, -1.0, -5.0)),
        *((make_trip(tip_amount=tip), None) for tip in (None, NAN)),
    ],
    "month_split": [
        (make_trip(month=month), split)
        for month, split in [(9, "train"), (10, "valid"), (11, "test"), (13, "test")]
    ],
}


def evaluate(spark, expression, values):
    df = make_df(spark, [{"value": value} for value in values])
    return [row[0] for row in df.select(expression(F.col("value"))).collect()]


@pytest.mark.parametrize("feature", FEATURE_CASES)
def test_derived_feature(spark, feature):
    trips, expected = zip(*FEATURE_CASES[feature], strict=True)
    cleaned = clean_trips(make_raw_trips_df(spark, trips)).orderBy("trip_id").collect()
    assert [row[feature] for row in cleaned] == list(expected)


def test_average_tip_includes_zeros_and_refunds_but_not_missing_tips(spark):
    raw_df = make_raw_trips_df(
        spark, [make_trip(tip_amount=tip) for tip in (3.0, 0.0, -1.0, None, NAN)]
    )
    summary = monthly_summary(clean_trips(raw_df)).first()
    assert (summary.trips, summary.tip_rate, summary.avg_tip_amount) == (
        5,
        0.2,
        pytest.approx(2 / 3),
    )


def test_top_zones_require_100_trips_and_are_ranked_before_rounding(spark):
    defaults = {"taxi_type": "yellow", "pickup_borough": "B", "avg_tip_amount": 1.0}
    zones = [("few", 99, 1.0), ("busy", 5000, 0.9001), ("best", 100, 0.9004)]
    rows = [
        {**defaults, "pickup_zone": z, "trips": n, "tip_rate": rate}
        for z, n, rate in zones
    ]
    top = top_zones(make_df(spark, rows)).orderBy("zone_rank").collect()
    assert [(row.pickup_zone, row.tip_rate_shown) for row in top] == [
        ("best", 0.9),
        ("busy", 0.9),
    ]


def test_expected_tip_combines_both_stages_and_is_never_negative(spark):
    outputs = [(0.8, math.log(4)), (0.5, -0.2), (0.4999, 0.0)]
    df = make_df(
        spark, [{"tip_probability": p, "predicted_log_tip": log} for p, log in outputs]
    )
    scored = df.select(
        *scores.tip_amounts().values(), scores.predicted_label()
    ).collect()
    assert [tuple(row) for row in scored] == [
        pytest.approx((3, 2.4, 1)),
        (0, 0, 1),
        (0, 0, 0),
    ]
