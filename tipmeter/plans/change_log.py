"""Row-level change logs for reissued monthly files, whose editions share no trip key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipmeter import schemas
from tipmeter.errors import ReconciliationError
from tipmeter.operators.joins import join_lookup
from tipmeter.operators.pairing import pair_rows_by_key
from tipmeter.operators.reshape import union_all, replace_nans_with_null
from tipmeter.runtime.scratch import materialize, write_and_reload

_EDITION_KEY = ("source_file", "edition")
_RIDE_KEY = ("vendorid", *schemas.TRIP_TIME_COLUMNS, "pulocationid", "dolocationid")
_DIFF_SIDES = ("old", "new")


def write_change_log(first: DataFrame, reissues: DataFrame, folder: str) -> DataFrame:
    """Write `<folder>/change_log` from one service's original and reissued rows, and return it.

    Each edition is diffed against the previous one, or against the original file if there is none.
    Identical rows are matched one-to-one and not logged. Remaining rows that match on the ride
    key are 'corrected', and the others are 'dropped' or 'added'. Each log row holds the full `old`
    and `new` trip, plus the `changed_columns` of a correction. Raises `ReconciliationError` unless
    each edition's row count equals the previous count plus the net logged changes.
    """
    new = replace_nans_with_null(reissues.drop("taxi_type"))
    old = _get_previous_edition_rows(
        replace_nans_with_null(first.drop("taxi_type")), new
    )
    change_log = write_and_reload(_changes(old, new), f"{folder}/change_log")

    change_delta = F.when(F.col("change") == "added", 1).when(
        F.col("change") == "dropped", -1
    )
    row_deltas = ((old, F.lit(1)), (change_log, change_delta), (new, F.lit(-1)))
    count_diffs = (
        union_all(
            df.select(*_EDITION_KEY, delta.alias("step")) for df, delta in row_deltas
        )
        .groupBy(*_EDITION_KEY)
        .agg(F.sum("step").alias("surplus"))
    )
    if (
        mismatch := count_diffs.where(F.col("surplus") != 0)
        .orderBy(*_EDITION_KEY)
        .first()
    ):
        raise ReconciliationError(
            f"The log of {mismatch.source_file}, edition {mismatch.edition}, is off by {mismatch.surplus} rows"
        )
    return change_log


def _get_previous_edition_rows(first: DataFrame, reissues: DataFrame) -> DataFrame:
    """Return the rows that each edition replaces, labeled with the replacing edition's number."""
    previous_edition = F.lag("edition").over(
        Window.partitionBy("source_file").orderBy("edition")
    )
    editions = (
        reissues.select(*_EDITION_KEY)
        .distinct()
        .withColumn("earlier", previous_edition)
    )
    editions = materialize(editions, "editions")
    previous_rows = reissues.withColumnRenamed("edition", "earlier")
    return union_all(
        [
            join_lookup(
                first, editions.where(F.isnull("earlier")), ["source_file"], "inner"
            ),
            join_lookup(previous_rows, editions, ["source_file", "earlier"], "inner"),
        ]
    ).select(*reissues.columns)


def _changes(old: DataFrame, new: DataFrame) -> DataFrame:
    compare_cols = [
        name for name in new.columns if name not in (*_EDITION_KEY, "trip_id")
    ]
    exact_pairs = pair_rows_by_key([*_EDITION_KEY, *compare_cols], old=old, new=new)
    unmatched = materialize(
        exact_pairs.where(F.isnull("old") | F.isnull("new")), "changed-trips"
    )
    unmatched_by_side = {
        side: unmatched.where(F.isnotnull(side)).select(
            *_EDITION_KEY, *compare_cols, f"{side}.trip_id"
        )
        for side in _DIFF_SIDES
    }
    ride_pairs = pair_rows_by_key([*_EDITION_KEY, *_RIDE_KEY], **unmatched_by_side)
    trip_structs = {
        side: F.when(F.isnotnull(side), F.struct(*_RIDE_KEY, f"{side}.*"))
        for side in _DIFF_SIDES
    }

    added_or_dropped = F.when(F.isnull("old"), "added").when(F.isnull("new"), "dropped")
    change_type = added_or_dropped.otherwise("corrected")
    changed_columns = (
        F.when(
            (change_type == "corrected")
            & ~F.col("old")[name].eqNullSafe(F.col("new")[name]),
            name,
        )
        for name in sorted(compare_cols)
    )
    return ride_pairs.withColumns(trip_structs).select(
        *_EDITION_KEY,
        change_type.alias("change"),
        F.coalesce("new.trip_id", "old.trip_id").alias("trip_id"),
        F.col("old.trip_id").alias("old_trip_id"),
        F.array_compact(F.array(*changed_columns)).alias("changed_columns"),
        *_DIFF_SIDES,
    )
