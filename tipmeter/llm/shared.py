"""Broadcast support for instances of classes defined in this package."""

from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

Value = TypeVar("Value")


class BroadcastValue(Generic[Value]):
    """A value of bounded size, broadcast once to each executor along with its class definition."""

    def __init__(self, spark: SparkSession, value: Value):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def load(self) -> Value:
        return cloudpickle.loads(self._pickled.value)

    def destroy(self) -> None:
        self._pickled.destroy()
