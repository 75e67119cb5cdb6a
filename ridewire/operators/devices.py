"""Device health: rides whose device looks stuck.

A stuck device keeps reporting from one spot with the meter standing still,
often for hours, and can flood the topic on its own.  The report profiles
every ride's points by grid cell and flags the rides that report almost
entirely from one cell with a zero meter increment.

One pipeline: points are counted per (ride, cell) with map-side partial
aggregation, then folded per ride; the busiest cell is a ``max`` over
(count, cell) structs, so no ride's points are ever gathered in one place
and no join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewire.functions import grid, timefn
from ridewire.operators.cells import SQL_HAS_COORDS, sql_cell_centre, sql_cell_index, sql_cell_key


def stuck_devices(
    points: DataFrame, min_points: int = 100, min_cell_share: float = 0.9, min_idle_share: float = 0.5
) -> DataFrame:
    """Rides with at least ``min_points`` located points, at least
    ``min_cell_share`` of them in one cell and at least ``min_idle_share``
    of them with a zero meter increment.

    Columns: ride_id, points, cells (distinct cells visited), key, latitude
    and longitude of the busiest cell, cell_share, idle_share (share of
    points with increment exactly 0), first_ts and last_ts.
    """
    located = points.where(
        F.col("ride_id").isNotNull() & F.col("timestamp").isNotNull() & grid.has_coordinates()
    )
    per_cell = grid.with_cell_index(located).groupBy("ride_id", "lat_idx", "lon_idx").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("meter_increment") == 0, 1)).alias("idle"),
        F.min(timefn.micros("timestamp")).alias("s_us"),
        F.max(timefn.micros("timestamp")).alias("e_us"),
    )
    per_ride = per_cell.groupBy("ride_id").agg(
        F.sum("n").alias("points"),
        F.count(F.lit(1)).alias("cells"),
        F.max(F.struct("n", "lat_idx", "lon_idx")).alias("top"),
        F.sum("idle").alias("idle"),
        F.min("s_us").alias("s_us"),
        F.max("e_us").alias("e_us"),
    )
    profiled = per_ride.select(
        "ride_id",
        F.col("points").cast("bigint").alias("points"),
        F.col("cells").cast("bigint").alias("cells"),
        F.col("top.lat_idx").alias("lat_idx"),
        F.col("top.lon_idx").alias("lon_idx"),
        (F.col("top.n") / F.col("points")).alias("cell_share"),
        (F.col("idle") / F.col("points")).alias("idle_share"),
        timefn.ts_from_micros(F.col("s_us")).alias("first_ts"),
        timefn.ts_from_micros(F.col("e_us")).alias("last_ts"),
    )
    flagged = profiled.where(
        (F.col("points") >= min_points)
        & (F.col("cell_share") >= min_cell_share)
        & (F.col("idle_share") >= min_idle_share)
    )
    return flagged.select(
        "ride_id", "points", "cells", *grid.cell_columns(), "cell_share", "idle_share", "first_ts", "last_ts"
    )


# Reference SQL (DuckDB), with the default thresholds.
STUCK_DEVICES_SQL = f"""
WITH p AS (
  SELECT ride_id, {sql_cell_index('latitude')} AS li, {sql_cell_index('longitude')} AS oi,
         meter_increment, epoch_us("timestamp") AS us
  FROM ride_points WHERE ride_id IS NOT NULL AND "timestamp" IS NOT NULL AND {SQL_HAS_COORDS}
),
c AS (
  SELECT ride_id, li, oi, count(*) AS n, count(*) FILTER (WHERE meter_increment = 0) AS idle,
         min(us) AS s_us, max(us) AS e_us
  FROM p GROUP BY ride_id, li, oi
),
r AS (
  SELECT ride_id, sum(n) AS points, count(*) AS cells, sum(idle) AS idle, min(s_us) AS s_us, max(e_us) AS e_us,
         arg_max(li, (n, li, oi)) AS li, arg_max(oi, (n, li, oi)) AS oi, max(n) AS top_n
  FROM c GROUP BY ride_id
)
SELECT ride_id, CAST(points AS BIGINT) AS points, cells, {sql_cell_key('li', 'oi')} AS key,
       {sql_cell_centre('li')} AS latitude, {sql_cell_centre('oi')} AS longitude,
       top_n / points AS cell_share, idle / points AS idle_share,
       make_timestamp(s_us) AS first_ts, make_timestamp(e_us) AS last_ts
FROM r
WHERE points >= 100 AND top_n / points >= 0.9 AND idle / points >= 0.5
"""
