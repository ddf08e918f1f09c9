"""Staging of an operator's intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, so its upstream shuffle files are deleted immediately.
Aggregates are also materialized before being joined back to their input: adaptive query execution
only splits a join's skewed keys across tasks if both sides are shuffled solely for that join.
"""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tipmeter.runtime.scratch import materialize, write_and_reload, work_folder
from tipmeter.runtime.session import preferring

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Stage = Callable[[DataFrame], DataFrame]


@contextmanager
def staging(spark: SparkSession, label: str) -> Iterator[Stage]:
    """Yield a function that materializes a DataFrame as a table kept until the context exits."""
    table_ids = itertools.count()
    with work_folder(spark, label) as staging_dir:

        def stage(df: DataFrame) -> DataFrame:
            with preferring(spark, _SHUFFLE_CLEANUP_CONF):
                return write_and_reload(df, f"{staging_dir}/{next(table_ids)}")

        yield stage


def materialize_for_session(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame that backs an operator's result, keeping it until the session ends."""
    with preferring(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, label)
