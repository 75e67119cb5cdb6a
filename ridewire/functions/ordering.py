"""Order of a ride's points: which point is a ride's "first".

Points are ordered by timestamp, then point_idx, then latitude, then
longitude, with nulls last and NaN after numbers.  Spark already sorts NaN
above every number; a leading is-null flag on each field puts nulls last.
Wrapping the key and a payload in one struct lets a plain ``min`` find the
first point with partial (map-side) aggregation, so a ride with a huge
number of points never has to sit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PICKUP = "pickup"  # the only status that marks a pickup; compared exactly


def point_order_key(
    ts: str = "timestamp", idx: str = "point_idx", lat: str = "latitude", lon: str = "longitude"
) -> Column:
    fields = []
    for name in (ts, idx, lat, lon):
        fields.append(F.col(name).isNull())
        fields.append(F.col(name))
    return F.struct(*fields)


def first_point(*payload: Column, **key_cols: str) -> Column:
    """Aggregate: payload struct of the first point in the group."""
    return F.min(F.struct(point_order_key(**key_cols).alias("k"), F.struct(*payload).alias("v")))


def first_pickup(*payload: Column, status: str = "ride_status", **key_cols: str) -> Column:
    """Aggregate: payload struct of the first point whose status is exactly
    ``pickup``; null when the group has none."""
    return F.min(
        F.when(
            F.col(status) == F.lit(PICKUP),
            F.struct(point_order_key(**key_cols).alias("k"), F.struct(*payload).alias("v")),
        )
    )


def is_pickup(status: str = "ride_status") -> Column:
    return F.coalesce(F.col(status) == F.lit(PICKUP), F.lit(False))
