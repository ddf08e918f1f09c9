"""Expressions for extracting GeoJSON exterior rings and averaging their coordinates."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_RING_SCHEMA = "array<array<double>>"


def _parse_json_strict(text: Column, schema: str) -> Column:
    """Parse JSON, returning null unless the entire string is one value matching the schema.

    Spark ignores trailing content after a valid value, so the text is parsed twice, as `[text]`
    and `[text, null]`. These arrays have lengths one and two only if the text is a single value
    that does not close the wrapping array itself.
    """
    value_count = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    padded_array = F.from_json(
        F.concat(F.lit("["), text, F.lit(", null]")), f"array<{schema}>"
    )
    return F.when(value_count == 1, F.try_element_at(padded_array, F.lit(-2)))


def _is_valid_point(point: Column) -> Column:
    lon_plus_lat = F.get(point, 0) + F.get(point, 1)
    return lon_plus_lat.isNotNull() & (F.abs(lon_plus_lat) < math.inf)


def exterior_ring_points(geometry: Column) -> Column:
    """Return each polygon's exterior ring points in file order, or null for other geometries."""
    geom_type = geometry["type"]
    coordinates = geometry["coordinates"]
    polygons = F.when(
        geom_type == "Polygon",
        F.array(_parse_json_strict(coordinates, f"array<{_RING_SCHEMA}>")),
    ).when(
        geom_type == "MultiPolygon",
        _parse_json_strict(coordinates, f"array<array<{_RING_SCHEMA}>>"),
    )
    return F.flatten(
        F.flatten(F.transform(polygons, lambda rings: F.slice(rings, 1, 1)))
    )


def valid_points_or_empty(points: Column) -> Column:
    """Return the points if all have a finite longitude and latitude, or an empty array otherwise."""
    return F.when(F.forall(points, _is_valid_point), points).otherwise(
        F.array().cast(_RING_SCHEMA)
    )


def longitudes(points: Column) -> Column:
    return F.transform(points, lambda point: F.get(point, 0))


def latitudes(points: Column) -> Column:
    return F.transform(points, lambda point: F.get(point, 1))


def array_mean(values: Column) -> Column:
    """Return the arithmetic mean of an array, or null if it is empty."""
    total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
    return F.try_divide(total, F.size(values))
