"""Registry of all reports, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tipmeter.queries import (
    assessment,
    deliveries,
    features,
    geography,
    overview,
    predictions,
    tables,
    tipping,
    training,
    yardstick,
)

_REPORT_MODULES = (
    tables,
    deliveries,
    overview,
    tipping,
    geography,
    features,
    yardstick,
    training,
    assessment,
    predictions,
)

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: report
    for module in _REPORT_MODULES
    for name, report in inspect.getmembers(module, inspect.isfunction)
    if report.__module__ == module.__name__ and not name.startswith("_")
}
