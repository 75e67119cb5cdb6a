"""How rides move through the city: speeds per cell, and flows between cells.

A leg joins two consecutive points of a ride.  One ride may hold a large share
of all points, so a ride's points are never ordered in one task.  They are
ordered within short time buckets, which leave one row for each cell they
touch; the leg from a bucket's last point to the next bucket's first is then
found among those rows, whose number is bounded by the time span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewire.functions import grid, ordering, timefn
from ridewire.operators.cells import SQL_HAS_COORDS, sql_cell_centre, sql_cell_index, sql_cell_key
from ridewire.operators.sessions import pickup_location_sql, timed_points

EARTH_RADIUS_KM = 6371.0088
LONGEST_LEG_US = 45_000_000
BUCKET_US = 10_000_000
HOUR_US = 3_600_000_000


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance on a sphere between two positions in degrees (haversine, exact for short legs)."""
    lat1, lon1, lat2, lon2 = (F.radians(c.cast("double")) for c in (lat1, lon1, lat2, lon2))
    half = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    return F.asin(F.sqrt(F.least(half, F.lit(1.0)))) * (2 * EARTH_RADIUS_KM)


def _leg(start: str, end: str, longest_us: int) -> Column:
    """Length in km and time in seconds from one point to the next; null if they are no leg."""
    time = F.col(f"{end}.us") - F.col(f"{start}.us")
    km = great_circle_km(*(F.col(f"{p}.{c}") for p in (start, end) for c in ("latitude", "longitude")))
    return F.when((time > 0) & (time <= longest_us), F.struct(km.alias("km"), (time / 1e6).alias("seconds")))


def traffic_speed_map(
    points: DataFrame, longest_us: int = LONGEST_LEG_US, bucket_us: int = BUCKET_US, width_us: int = HOUR_US
) -> DataFrame:
    """Average speed of taxis per grid cell and hour.

    Two consecutive points of a ride form a leg if they are at most
    ``longest_us`` apart in time (and not simultaneous).  A leg counts in the
    cell and hour of its earlier point.  The speed is all length over all time,
    so long legs weigh more.  Points without ride, time or position take no
    part.  ``width_us`` must be a multiple of ``bucket_us``.
    """
    located = grid.with_cell_index(timed_points(points).where(grid.has_coordinates()))
    us = timefn.micros("timestamp")
    rows = located.select(
        "ride_id", "lat_idx", "lon_idx", timefn.bucket(us, bucket_us).alias("b"),
        F.struct(ordering.point_order_key().alias("k"), us.alias("us"), "latitude", "longitude").alias("p"))
    in_bucket = Window.partitionBy("ride_id", "b").orderBy("p")
    legs = rows.withColumn("next", F.lead("p").over(in_bucket)).withColumn("leg", _leg("p", "next", longest_us))
    by_cell = legs.groupBy("ride_id", "b", "lat_idx", "lon_idx").agg(
        F.sum("leg.km").alias("km"), F.sum("leg.seconds").alias("seconds"), F.min("p").alias("first"), F.max("p").alias("last"))

    # the cell where a bucket ends also gets the leg to the first point after the bucket
    later = Window.partitionBy("ride_id").orderBy(F.desc("b")).rangeBetween(Window.unboundedPreceding, -1)
    ends = F.col("last") == F.max("last").over(Window.partitionBy("ride_id", "b"))
    crossing = by_cell.withColumn("next", F.when(ends, F.min("first").over(later))).withColumn("leg", _leg("last", "next", longest_us))
    per_ride = crossing.where(F.col("km").isNotNull() | F.col("leg").isNotNull()).groupBy(
        timefn.floor_div(F.col("b"), width_us // bucket_us).alias("w"), "lat_idx", "lon_idx", "ride_id"
    ).agg(*(F.sum(F.coalesce(c, F.lit(0.0)) + F.coalesce(f"leg.{c}", F.lit(0.0))).alias(c) for c in ("km", "seconds")))
    cells = per_ride.groupBy("w", "lat_idx", "lon_idx").agg(
        F.count("*").alias("rides"), F.sum("seconds").alias("seconds"), F.sum("km").alias("km"))
    return cells.select(
        timefn.ts_from_micros(F.col("w") * width_us).alias("window_start"),
        timefn.ts_from_micros((F.col("w") + 1) * width_us).alias("window_end"),
        *grid.cell_columns(), "rides", "seconds", (F.col("km") / F.col("seconds") * 3600).alias("speed_kmh"))


def pickup_dropoff_flows(points: DataFrame) -> DataFrame:
    """Rides between each pair of pickup and dropoff cells, with their mean duration in seconds.

    A ride counts once: from its first pickup to its last dropoff, if that is
    not earlier.  (If any dropoff is late enough, the last one is.)  Both are
    single aggregates, so points are combined before the shuffle.  Rides
    without either, or without a position there, are left out.
    """
    place = [timefn.micros("timestamp").alias("us"), F.col("latitude"), F.col("longitude")]
    last_dropoff = F.max(F.when(
        F.col("ride_status") == "dropoff", F.struct(ordering.point_order_key().alias("k"), F.struct(*place).alias("v"))))
    rides = timed_points(points).groupBy("ride_id").agg(ordering.first_pickup(*place).alias("p"), last_dropoff.alias("d"))
    rides = rides.select("p.v.*", F.col("d.v").alias("d")).where(F.col("d.us") >= F.col("us"))
    ends = rides.where(grid.has_coordinates() & grid.has_coordinates("d.latitude", "d.longitude"))
    flows = ends.groupBy(
        grid.cell_index("latitude").alias("from_lat"), grid.cell_index("longitude").alias("from_lon"),
        grid.cell_index("d.latitude").alias("to_lat"), grid.cell_index("d.longitude").alias("to_lon"),
    ).agg(F.count("*").alias("rides"), F.avg((F.col("d.us") - F.col("us")) / 1e6).alias("mean_duration_s"))
    names = ("key", "latitude", "longitude")
    return flows.select(
        *(c.alias(f"pickup_{n}") for n, c in zip(names, grid.cell_columns("from_lat", "from_lon"))),
        *(c.alias(f"dropoff_{n}") for n, c in zip(names, grid.cell_columns("to_lat", "to_lon"))),
        "rides", "mean_duration_s")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): each ride's points in one ordered window.

TRAFFIC_SPEED_MAP_SQL = f"""
WITH t AS (
  SELECT *, epoch_us("timestamp") AS us, radians(CAST(latitude AS DOUBLE)) AS la, radians(CAST(longitude AS DOUBLE)) AS lo
  FROM ride_points WHERE ride_id IS NOT NULL AND "timestamp" IS NOT NULL AND {SQL_HAS_COORDS}
),
n AS (
  SELECT *, lead(us) OVER o - us AS time, lead(la) OVER o AS la2, lead(lo) OVER o AS lo2
  FROM t WINDOW o AS (PARTITION BY ride_id ORDER BY "timestamp", point_idx, latitude, longitude)
),
l AS (
  SELECT ride_id, us // {HOUR_US} AS w, {sql_cell_index('latitude')} AS li, {sql_cell_index('longitude')} AS oi, time / 1e6 AS s,
         2 * {EARTH_RADIUS_KM} * asin(sqrt(least(1, sin((la2 - la) / 2) ** 2 + cos(la) * cos(la2) * sin((lo2 - lo) / 2) ** 2))) AS km
  FROM n WHERE time > 0 AND time <= {LONGEST_LEG_US}
)
SELECT make_timestamp(w * {HOUR_US}) AS window_start, make_timestamp((w + 1) * {HOUR_US}) AS window_end,
       {sql_cell_key('li', 'oi')} AS key, {sql_cell_centre('li')} AS latitude, {sql_cell_centre('oi')} AS longitude,
       count(DISTINCT ride_id) AS rides, sum(s) AS seconds, sum(km) / sum(s) * 3600 AS speed_kmh
FROM l GROUP BY w, li, oi
"""

PICKUP_DROPOFF_FLOWS_SQL = f"""
WITH p AS ({pickup_location_sql("ride_points")}),
d AS (
  SELECT r.ride_id, r.latitude, r.longitude, p.pickup_latitude, p.pickup_longitude,
         (epoch_us(r."timestamp") - epoch_us(p.pickup_ts)) / 1e6 AS s,
         row_number() OVER (PARTITION BY r.ride_id ORDER BY r."timestamp" DESC, r.point_idx DESC NULLS FIRST,
                            r.latitude DESC NULLS FIRST, r.longitude DESC NULLS FIRST) AS rn
  FROM ride_points r JOIN p ON r.ride_id = p.ride_id
  WHERE r.ride_status = 'dropoff' AND r."timestamp" >= p.pickup_ts
),
c AS (
  SELECT {sql_cell_index('pickup_latitude')} AS pla, {sql_cell_index('pickup_longitude')} AS plo,
         {sql_cell_index('latitude')} AS dla, {sql_cell_index('longitude')} AS dlo, s
  FROM d WHERE rn = 1 AND {SQL_HAS_COORDS} AND pickup_latitude IS NOT NULL AND pickup_longitude IS NOT NULL
    AND NOT isnan(pickup_latitude) AND NOT isnan(pickup_longitude)
)
SELECT {sql_cell_key('pla', 'plo')} AS pickup_key, {sql_cell_centre('pla')} AS pickup_latitude, {sql_cell_centre('plo')} AS pickup_longitude,
       {sql_cell_key('dla', 'dlo')} AS dropoff_key, {sql_cell_centre('dla')} AS dropoff_latitude, {sql_cell_centre('dlo')} AS dropoff_longitude,
       count(*) AS rides, avg(s) AS mean_duration_s
FROM c GROUP BY pla, plo, dla, dlo
"""
