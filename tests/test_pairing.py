"""Tests for matching rows without a unique key: refunds to trips, and across file editions."""

import random
from collections import defaultdict
from itertools import zip_longest

import pandas as pd
import pytest

from tests.builders import (
    NAN,
    make_df,
    make_raw_trips_df,
    make_reissued_trip,
    make_trip,
    write_tables,
)
from tipmeter import schemas
from tipmeter.cli import main
from tipmeter.errors import ReconciliationError
from tipmeter.operators.pairing import pair_rows_by_key
from tipmeter.plans import change_log, settlement
from tipmeter.queries.tables import reissue_change_log

ROW_SCHEMA = schemas.struct(
    trip_id=schemas.LONG, zone=schemas.STRING, fare=schemas.DOUBLE
)


def make_refund(*service_and_month, **overrides) -> dict:
    amounts = {"fare_amount": -10.0, "tip_amount": -2.0, "total_amount": -13.0}
    return make_trip(*service_and_month, **(amounts | overrides))


@pytest.mark.parametrize("hot_key_rows", [10_000, 100])
def test_pairs_rows_by_rank_within_key_regardless_of_skew(
    spark, monkeypatch, hot_key_rows
):
    monkeypatch.setattr("tipmeter.operators.pairing.HOT_KEY_ROWS", hot_key_rows)
    rng = random.Random(0)
    sides = {}
    ids_by_key = defaultdict(lambda: {"old": [], "new": []})
    for side, count in (("old", 600), ("new", 500)):
        rows = [
            (
                trip_id,
                rng.choice([None, None, "a", "b"]),
                rng.choice([0.0, -0.0, None, count]),
            )
            for trip_id in rng.sample(range(1000), count)
        ]
        sides[side] = make_df(
            spark, [dict(zip(ROW_SCHEMA.names, row)) for row in rows], ROW_SCHEMA
        )
        for trip_id, *key in rows:
            ids_by_key[tuple(key)][side].append(trip_id)
    expected = {
        (*key, *pair)
        for key, ids_by_side in ids_by_key.items()
        for pair in zip_longest(*map(sorted, ids_by_side.values()))
    }
    pairs = pair_rows_by_key(["zone", "fare"], **sides).select(
        "zone", "fare", "old.trip_id", "new.trip_id"
    )
    actual = list(map(tuple, pairs.collect()))
    assert set(actual) == expected and len(actual) == len(expected)


@pytest.mark.parametrize("broadcast", [True, False])
def test_each_refund_cancels_one_trip(spark, tmp_path, monkeypatch, broadcast):
    monkeypatch.setattr(settlement, "fits_broadcast", lambda _: broadcast)
    january_times = {name: make_trip()[name] for name in schemas.TRIP_TIME_COLUMNS}
    trips = [
        make_refund("yellow", 2, **january_times),
        make_trip(),
        make_trip(),
        make_refund("green"),
        make_trip(tip_amount=0.0, total_amount=NAN, payment_type=2),
        make_refund(tip_amount=0.0, total_amount=None),
        make_refund(tip_amount=-0.0, total_amount=NAN),
        make_refund(tip_amount=-2.01),
        make_trip(fare_amount=NAN),
        make_trip(fare_amount=0.0),
    ]
    for _ in range(2):
        reversals = settlement.settle_trips(
            make_raw_trips_df(spark, trips), str(tmp_path)
        )
    assert {
        row.trip_id: (row.pickup_month, *row[5:]) for row in reversals.collect()
    } == {
        1: (2, 2, 1, True),
        4: (1, None, None, False),
        6: (1, 5, 1, False),
        7: (1, None, None, False),
        8: (1, None, None, False),
    }
    settled = pd.read_parquet(
        tmp_path / "settled_trips/taxi_type=yellow/pickup_month=1"
    )
    assert sorted(settled.trip_id) == [3, 9, 10]
    assert sorted(pd.read_parquet(tmp_path / "unpaired_reversals").trip_id) == [4, 7, 8]


def test_missing_refund_fails_settlement_reconciliation(spark, tmp_path, monkeypatch):
    original_match = settlement.match_reversals
    monkeypatch.setattr(
        settlement, "match_reversals", lambda trips: original_match(trips).limit(0)
    )
    with pytest.raises(
        ReconciliationError, match="1 settled, 0 cancelled and 0 reversals of 2"
    ):
        settlement.settle_trips(
            make_raw_trips_df(spark, [make_trip(), make_refund()]), str(tmp_path)
        )


@pytest.fixture(scope="module")
def editions_dir(tmp_path_factory) -> str:
    originals = [
        make_trip("green", 5),
        make_trip("green", 5),
        make_trip("green", 5, dolocationid=3),
        make_trip("green", 6),
    ]
    reissues = [
        make_reissued_trip(5, 2, " 1.0", tip_amount=5.0, ratecodeid=NAN),
        make_reissued_trip(5, 2),
        make_reissued_trip(5, 2, dolocationid=4),
        make_reissued_trip(5, 4, tip_amount=5.0, ratecodeid=None),
        make_reissued_trip(4, 2),
    ]
    return write_tables(
        tmp_path_factory.mktemp("editions"), originals, reissues=reissues
    )


def test_change_log_diffs_each_edition_against_previous(spark, editions_dir):
    changes = reissue_change_log(spark, editions_dir).collect()
    assert sorted((int(row.source_file[-10:-8]), *row[1:]) for row in changes) == [
        (4, 2, "added", 5, None, None, 2.0, []),
        (5, 2, "added", 3, None, None, 2.0, []),
        (5, 2, "corrected", 1, 2, 2.0, 5.0, ["ratecodeid", "tip_amount"]),
        (5, 2, "dropped", 3, 3, 2.0, None, []),
        (5, 4, "dropped", 2, 2, 2.0, None, []),
        (5, 4, "dropped", 3, 3, 2.0, None, []),
    ]


def test_cli_commands_write_full_trip_records(spark, editions_dir, tmp_path):
    reissues_path = f"{editions_dir}/green_reissues.parquet"
    assert (
        main(
            [
                "changes",
                editions_dir,
                reissues_path,
                str(tmp_path),
                "--service",
                "green",
            ]
        )
        == 0
    )
    (row,) = (
        pd.read_parquet(tmp_path / "change_log")
        .query("change == 'corrected'")
        .itertuples()
    )
    assert (row.old["dolocationid"], row.old["ratecodeid"], row.new["ratecodeid"]) == (
        2,
        1,
        None,
    )
    assert main(["settle", editions_dir, str(tmp_path)]) == 0
    assert len(pd.read_parquet(tmp_path / "settled_trips")) == 4


def test_missing_change_fails_change_log_reconciliation(
    spark, editions_dir, monkeypatch
):
    original_changes = change_log._changes
    monkeypatch.setattr(
        change_log,
        "_changes",
        lambda *args: original_changes(*args).where("edition < 4"),
    )
    with pytest.raises(
        ReconciliationError, match="05.parquet, edition 4, is off by 2 rows"
    ):
        reissue_change_log(spark, editions_dir)
