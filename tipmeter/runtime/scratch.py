"""Intermediate tables and their scratch space in the cluster's shared checkpoint directory."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tipmeter.errors import TipmeterError
from tipmeter.runtime.filesystem import ManagedFolder

_scopes: list[list[ManagedFolder]] = []


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, setting it on the SparkContext if that has none.

    Uses `spark.checkpoint.dir`, then the context's checkpoint directory. Only a local session may
    leave both unset, in which case it gets a temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise TipmeterError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="tipmeter-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def _create_managed_folder(spark: SparkSession, label: str) -> ManagedFolder:
    return ManagedFolder(
        spark, f"{checkpoint_root(spark)}/tipmeter-{label}-{uuid.uuid4().hex}"
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared folder, deleted when the active `scratch_scope` or the application exits."""
    folder = _create_managed_folder(spark, label)
    folder.remove_on_exit()
    if _scopes:
        _scopes[-1].append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that any thread created during the block.

    A report's DataFrame may read lazily from scratch tables, so a long-running application should
    wrap each report in a scope together with the step that saves its result.
    """
    _scopes.append([])
    try:
        yield
    finally:
        for folder in _scopes.pop():
            folder.remove()


@contextmanager
def work_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary shared folder that is deleted when the block exits."""
    folder = _create_managed_folder(spark, label)
    try:
        yield folder.path
    finally:
        folder.remove()


@contextmanager
def checkpointed(spark: SparkSession, rdd: RDD) -> Iterator[None]:
    """Mark a cached RDD for checkpointing by its first job, and delete the checkpoint on exit."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))
    folder = ManagedFolder(spark, f"{sc.getCheckpointDir()}/rdd-{rdd.id()}")
    try:
        rdd.checkpoint()
        yield
    finally:
        folder.remove()


def create_literal_df(
    spark: SparkSession, rows: list[dict], schema: StructType
) -> DataFrame:
    """Create a small local relation, which has a known size and needs no Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet in overwrite mode and return a DataFrame that reads it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute `df` once into a scratch table and return that table.

    Unlike a cache, the table survives executor loss and truncates the lineage. Its size is known
    from its files, which lets a later join decide whether to broadcast it.
    """
    return write_and_reload(df, f"{create_scratch_folder(df.sparkSession, label)}/rows")
