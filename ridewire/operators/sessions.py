"""Ride sessions over stored point history.

A ride is a time series of points keyed by ``ride_id``.  The "first" point
of a ride or session follows the order in ``functions.ordering``; a pickup
is a point whose status is exactly ``pickup``.

Skew: one ride may hold a large share of all points (a stuck device).  No
job here puts a ride's raw points into one task.  Per-ride facts (span,
first pickup, first point) are ``min``/``max`` aggregates that combine on
the map side.  Gap sessionization first folds points into epoch-aligned
buckets as wide as the gap: two points in one bucket are less than a gap
apart, so a bucket never splits and only the bucket summaries (bounded by
the time span, not the data volume) are ordered per ride.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewire.functions import grid, ordering, timefn
from ridewire.operators.cells import SQL_HAS_COORDS, sql_cell_centre, sql_cell_index, sql_cell_key

GAP_US = 45_000_000
MINUTE_US = 60_000_000
SECOND_US = 1_000_000
HOUR_US = 3_600_000_000


def timed_points(points: DataFrame) -> DataFrame:
    """Rows that belong to a ride's timeline: ride id and timestamp present."""
    return points.where(F.col("ride_id").isNotNull() & F.col("timestamp").isNotNull())


def _loc(*names: str) -> list[Column]:
    return [F.col(n) for n in names]


def ride_span(points: DataFrame) -> DataFrame:
    """Per ride: earliest and latest event time (epoch ms, floored) and points."""
    rides = timed_points(points).groupBy("ride_id").agg(
        F.min(timefn.micros("timestamp")).alias("s_us"),
        F.max(timefn.micros("timestamp")).alias("e_us"),
        F.count(F.lit(1)).alias("points"),
    )
    return rides.select(
        "ride_id",
        timefn.millis_floor(F.col("s_us")).alias("start_ms"),
        timefn.millis_floor(F.col("e_us")).alias("end_ms"),
        (timefn.millis_floor(F.col("e_us")) - timefn.millis_floor(F.col("s_us"))).alias("duration_ms"),
        "points",
    )


def pickup_location(points: DataFrame) -> DataFrame:
    """Per ride: position and time of its first pickup; nulls when it has none."""
    rides = timed_points(points).groupBy("ride_id").agg(
        ordering.first_pickup(*_loc("latitude", "longitude", "timestamp")).alias("p")
    )
    return rides.select(
        "ride_id",
        F.col("p.v.latitude").alias("pickup_latitude"),
        F.col("p.v.longitude").alias("pickup_longitude"),
        F.col("p.v.timestamp").alias("pickup_ts"),
    )


def start_location(points: DataFrame) -> DataFrame:
    """Per ride: its first pickup's position, else its first point's."""
    rides = timed_points(points).groupBy("ride_id").agg(
        ordering.first_pickup(*_loc("latitude", "longitude")).alias("p"),
        ordering.first_point(*_loc("latitude", "longitude")).alias("f"),
    )
    chosen = F.coalesce(F.col("p.v"), F.col("f.v"))
    return rides.select(
        "ride_id",
        chosen.getField("latitude").alias("latitude"),
        chosen.getField("longitude").alias("longitude"),
        F.col("p").isNotNull().alias("from_pickup"),
    )


def _bucket_summaries(points: DataFrame, gap_us: int, *extra: Column) -> DataFrame:
    """Per ride and gap-wide time bucket: span, count, first pickup and first
    point (plus any ``extra`` aggregates)."""
    timed = timed_points(points).withColumn("us", timefn.micros("timestamp"))
    return timed.groupBy("ride_id", timefn.bucket(F.col("us"), gap_us).alias("b")).agg(
        F.min("us").alias("s_us"),
        F.max("us").alias("e_us"),
        F.count(F.lit(1)).alias("n"),
        ordering.first_pickup(*_loc("latitude", "longitude")).alias("p"),
        ordering.first_point(*_loc("latitude", "longitude")).alias("f"),
        *extra,
    )


def _numbered_sessions(buckets: DataFrame, gap_us: int) -> DataFrame:
    """Number each ride's sessions over its bucket summaries: a bucket opens a
    session when it starts more than ``gap_us`` after the previous one ends."""
    by_ride = Window.partitionBy("ride_id").orderBy("b")
    prev_end = F.lag("e_us").over(by_ride)
    flagged = buckets.withColumn(
        "new", F.when(prev_end.isNull() | ((F.col("s_us") - prev_end) > gap_us), 1).otherwise(0)
    )
    return flagged.withColumn("sess", F.sum("new").over(by_ride.rowsBetween(Window.unboundedPreceding, 0)))


def ride_sessions_by_gap(points: DataFrame, gap_us: int = GAP_US) -> DataFrame:
    """Split each ride into sessions where consecutive points are more than
    ``gap_us`` apart (exactly the gap does not split).

    Output: sessionId (the ride id), start location (first pickup of the
    session, else its first point), startTimestamp and durationMs in floored
    epoch milliseconds, and the session's point count.
    """
    numbered = _numbered_sessions(_bucket_summaries(points, gap_us), gap_us)
    sessions = numbered.groupBy("ride_id", "sess").agg(
        F.min("s_us").alias("s_us"),
        F.max("e_us").alias("e_us"),
        F.sum("n").alias("points"),
        F.min("p").alias("p"),
        F.min("f").alias("f"),
    )
    chosen = F.coalesce(F.col("p.v"), F.col("f.v"))
    start_ms = timefn.millis_floor(F.col("s_us"))
    return sessions.select(
        F.col("ride_id").alias("sessionId"),
        chosen.getField("latitude").alias("latitude"),
        chosen.getField("longitude").alias("longitude"),
        start_ms.alias("startTimestamp"),
        (timefn.millis_floor(F.col("e_us")) - start_ms).alias("durationMs"),
        F.col("points").cast("bigint").alias("points"),
        F.col("s_us").alias("start_us"),
        F.col("e_us").alias("end_us"),
    )


def ride_gap_profile(points: DataFrame, gap_us: int = GAP_US) -> DataFrame:
    """Per ride: points, and how often and how long it went silent.

    Counts gaps between consecutive points longer than 45 s, 5 min and
    30 min, and the longest gap over 45 s in seconds (null when none), to
    tune the session timeout from data.  A gap longer than the bucket width
    can only fall between two non-empty buckets, so the bounded bucket
    summaries give every such gap exactly, without ordering raw points.
    """
    buckets = _bucket_summaries(points, gap_us)
    prev_end = F.lag("e_us").over(Window.partitionBy("ride_id").orderBy("b"))
    gaps = buckets.withColumn("gap", F.col("s_us") - prev_end)

    def over(limit_us: int) -> Column:
        return F.count(F.when(F.col("gap") > F.lit(limit_us), 1))

    profile = gaps.groupBy("ride_id").agg(
        F.sum("n").cast("bigint").alias("points"),
        over(gap_us).alias("gaps_over_45s"),
        over(300_000_000).alias("gaps_over_5m"),
        over(1_800_000_000).alias("gaps_over_30m"),
        (F.max(F.when(F.col("gap") > F.lit(gap_us), F.col("gap"))) / F.lit(1e6)).alias("longest_gap_s"),
    )
    return profile


SESSION_COLUMNS = ["sessionId", "latitude", "longitude", "startTimestamp", "durationMs", "points"]


def busiest_pickups(sessions: DataFrame) -> DataFrame:
    """Sessions per start cell, from the rows of ``ride_sessions_by_gap``."""
    located = sessions.where(grid.has_coordinates())
    counts = grid.with_cell_index(located).groupBy("lat_idx", "lon_idx").agg(
        F.count(F.lit(1)).alias("sessions")
    )
    return counts.select(*grid.cell_columns(), "sessions")


def top_pickup_cells(pickups: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest pickup cells: sessions descending, then key ascending.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k merged once, so
    no full sort of the cell table happens; the rank is numbered over the
    ``k`` survivors only.
    """
    order = [F.col("sessions").desc(), F.col("key").asc()]
    top = pickups.orderBy(*order).limit(k).coalesce(1)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "key", "latitude", "longitude", "sessions")


def revenue_by_pickup_cell(points: DataFrame, gap_us: int = GAP_US, width_us: int = HOUR_US) -> DataFrame:
    """Metered dollars by the cell and hour in which ride sessions start.

    All dollars of a session are credited to its start, however long it goes
    on.  Rows repeated whole count once; sessions without dollars still count.
    """
    dollars = F.sum(F.col("meter_increment").cast("double")).alias("revenue")
    buckets = _bucket_summaries(timed_points(points).dropDuplicates(), gap_us, dollars)
    sessions = _numbered_sessions(buckets, gap_us).groupBy("ride_id", "sess").agg(
        F.min("s_us").alias("s_us"), F.min("p").alias("p"), F.min("f").alias("f"), F.sum("revenue").alias("revenue"))
    starts = sessions.select(timefn.bucket(F.col("s_us"), width_us).alias("w"), F.coalesce("p.v", "f.v").alias("start"), "revenue")
    located = grid.with_cell_index(starts.select("w", "start.*", "revenue").where(grid.has_coordinates()))
    cells = located.groupBy("w", "lat_idx", "lon_idx").agg(F.count("*").alias("sessions"), F.sum("revenue").alias("revenue"))
    return cells.select(
        timefn.ts_from_micros(F.col("w") * width_us).alias("window_start"),
        timefn.ts_from_micros((F.col("w") + 1) * width_us).alias("window_end"),
        *grid.cell_columns(), "sessions", "revenue")


def _active_minutes(start_us: Column, end_us: Column, width_us: int = MINUTE_US) -> Column:
    """Minute windows overlapping the half-open activity interval [start, end)."""
    return F.sequence(
        timefn.bucket(start_us, width_us), timefn.bucket(end_us - F.lit(1), width_us)
    )


def active_pickup_heatmap(
    sessions: DataFrame, gap_us: int = GAP_US, width_us: int = MINUTE_US
) -> DataFrame:
    """Sessions active per event-time minute and start cell.

    A session is active over [startTimestamp, last point + gap): it stays on
    the map until it would time out.  Each session expands to the minutes
    it overlaps, a number bounded by its duration, not by its point count.
    """
    located = grid.with_cell_index(sessions.where(grid.has_coordinates()))
    start_us = F.col("startTimestamp") * F.lit(1000)
    spans = located.select(
        "lat_idx",
        "lon_idx",
        F.explode(_active_minutes(start_us, F.col("end_us") + F.lit(gap_us), width_us)).alias("w"),
    )
    counts = spans.groupBy("w", "lat_idx", "lon_idx").agg(F.count(F.lit(1)).alias("active_sessions"))
    return counts.select(
        timefn.ts_from_micros(F.col("w") * F.lit(width_us)).alias("window_start"),
        timefn.ts_from_micros((F.col("w") + 1) * F.lit(width_us)).alias("window_end"),
        *grid.cell_columns(),
        "active_sessions",
    )


def active_rides_per_minute(
    sessions: DataFrame, gap_us: int = GAP_US, width_us: int = MINUTE_US
) -> DataFrame:
    """Per event-time minute: sessions active, sessions started, distinct rides active."""
    start_min = timefn.bucket(F.col("start_us"), width_us)
    spans = sessions.select(
        "sessionId",
        start_min.alias("start_w"),
        F.explode(_active_minutes(F.col("start_us"), F.col("end_us") + F.lit(gap_us), width_us)).alias("w"),
    )
    counts = spans.groupBy("w").agg(
        F.count(F.lit(1)).alias("active_sessions"),
        F.count(F.when(F.col("start_w") == F.col("w"), 1)).alias("started"),
        F.count_distinct("sessionId").alias("rides"),
    )
    return counts.select(
        timefn.ts_from_micros(F.col("w") * F.lit(width_us)).alias("window_start"),
        "active_sessions",
        "started",
        "rides",
    )


def session_duration_quantiles(sessions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Session count, longest and mean duration, and approximate p50/p90/p99.

    ``percentile_approx`` keeps a bounded summary per partition and merges
    them; with ``accuracy`` 10000 the rank error is at most 0.01% of the
    session count, and each quantile is a duration that occurs.
    """
    q = F.percentile_approx("durationMs", [0.5, 0.9, 0.99], accuracy)
    agg = sessions.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.max("durationMs").alias("max_duration_ms"),
        F.avg(F.col("durationMs").cast("double")).alias("mean_duration_ms"),
        q.alias("q"),
    )
    return agg.select(
        "sessions",
        F.col("max_duration_ms").cast("bigint").alias("max_duration_ms"),
        "mean_duration_ms",
        F.col("q")[0].cast("bigint").alias("p50_duration_ms"),
        F.col("q")[1].cast("bigint").alias("p90_duration_ms"),
        F.col("q")[2].cast("bigint").alias("p99_duration_ms"),
    )


def ride_summary(points: DataFrame, gap_us: int = GAP_US) -> DataFrame:
    """One row per ride: span, distinct points, pickup and start places,
    whether it dropped off, metered dollars over distinct rows, and sessions.

    Whole-row repeats are removed once.  Everything else comes from one
    pass: gap-bucket summaries (which also carry dollars and dropoffs), one
    ordered pass per ride over those summaries to number sessions, and one
    aggregate per ride on the same partitioning, so no join is needed.
    """
    distinct_rows = timed_points(points).dropDuplicates()
    buckets = _bucket_summaries(
        distinct_rows,
        gap_us,
        F.max(F.col("ride_status") == F.lit("dropoff")).alias("dropoff"),
        F.sum(F.col("meter_increment").cast("double")).alias("revenue"),
    )
    per_ride = _numbered_sessions(buckets, gap_us).groupBy("ride_id").agg(
        F.min("s_us").alias("s_us"),
        F.max("e_us").alias("e_us"),
        F.sum("n").alias("points"),
        F.min("p").alias("p"),
        F.min("f").alias("f"),
        F.max("dropoff").alias("has_dropoff"),
        F.sum("revenue").alias("revenue"),
        F.sum("new").alias("sessions"),
    )
    start = F.coalesce(F.col("p.v"), F.col("f.v"))
    s_ms = timefn.millis_floor(F.col("s_us"))
    e_ms = timefn.millis_floor(F.col("e_us"))
    return per_ride.select(
        "ride_id",
        s_ms.alias("start_ms"),
        e_ms.alias("end_ms"),
        (e_ms - s_ms).alias("duration_ms"),
        F.col("points").cast("bigint").alias("points"),
        F.col("p.v.latitude").alias("pickup_latitude"),
        F.col("p.v.longitude").alias("pickup_longitude"),
        start.getField("latitude").alias("start_latitude"),
        start.getField("longitude").alias("start_longitude"),
        F.coalesce(F.col("has_dropoff"), F.lit(False)).alias("has_dropoff"),
        "revenue",
        F.col("sessions").cast("bigint").alias("sessions"),
    )


def session_replay_by_arrival(
    points: DataFrame, timeout_batches: int = 45, batch_us: int = SECOND_US
) -> DataFrame:
    """Replay the live session job over history, one micro-batch per arrival second.

    Batch ``b`` holds the points whose arrival falls in second ``b``.  A
    ride's first batch opens a session at its first pickup in the batch
    (else its first point), with start and end its earliest and latest
    timestamps there.  Later batches replace the location only with a new
    pickup, never lower the start, and raise the end.  Every touched batch
    emits a snapshot; when no rows come for ``timeout_batches + 1`` batches
    after batch ``b``, the session emits an expired copy at
    ``b + timeout_batches + 1`` and closes, and a later row opens a new one.

    Points fold into one summary per ride and batch first (partial
    aggregation), so the per-ride ordering only sees one row per second.
    """
    expiry = timeout_batches + 1
    timed = timed_points(points).withColumn("us", timefn.micros("timestamp"))
    per_batch = timed.groupBy(
        "ride_id", timefn.bucket(timefn.micros("arrival_ts"), batch_us).alias("b")
    ).agg(
        F.min("us").alias("s_us"),
        F.max("us").alias("e_us"),
        ordering.first_pickup(*_loc("latitude", "longitude")).alias("p"),
        ordering.first_point(*_loc("latitude", "longitude")).alias("f"),
    )
    by_ride = Window.partitionBy("ride_id").orderBy("b")
    prev_b = F.lag("b").over(by_ride)
    numbered = per_batch.withColumn(
        "new", F.when(prev_b.isNull() | ((F.col("b") - prev_b) > expiry), 1).otherwise(0)
    ).withColumn("sess", F.sum("new").over(by_ride.rowsBetween(Window.unboundedPreceding, 0)))
    running = Window.partitionBy("ride_id", "sess").orderBy("b").rowsBetween(
        Window.unboundedPreceding, 0
    )
    snap = numbered.select(
        "ride_id",
        "sess",
        "b",
        F.first("s_us").over(running).alias("start_us"),
        F.max("e_us").over(running).alias("end_us"),
        F.coalesce(
            F.last(F.col("p.v"), ignorenulls=True).over(running), F.first(F.col("f.v")).over(running)
        ).alias("loc"),
        F.max("b").over(Window.partitionBy("ride_id", "sess")).alias("last_b"),
    )
    start_ms = timefn.millis_floor(F.col("start_us"))
    duration = timefn.millis_floor(F.col("end_us")) - start_ms

    def _rows(batch: Column, expired: bool) -> list[Column]:
        return [
            timefn.ts_from_micros(batch * F.lit(batch_us)).alias("batch_start"),
            F.col("ride_id").alias("sessionId"),
            F.col("loc.latitude").alias("latitude"),
            F.col("loc.longitude").alias("longitude"),
            start_ms.alias("startTimestamp"),
            duration.alias("durationMs"),
            F.lit(expired).alias("expired"),
        ]

    updates = snap.select(*_rows(F.col("b"), False))
    expiries = snap.where(F.col("b") == F.col("last_b")).select(
        *_rows(F.col("b") + F.lit(expiry), True)
    )
    return updates.unionByName(expiries)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).  DuckDB sorts nulls last and NaN after numbers by
# default, which is the point order used here.

_ORDER = '"timestamp", point_idx, latitude, longitude'
_TIMED = 'ride_id IS NOT NULL AND "timestamp" IS NOT NULL'


def ride_span_sql(src: str) -> str:
    return f"""
SELECT ride_id, min(epoch_us("timestamp")) // 1000 AS start_ms, max(epoch_us("timestamp")) // 1000 AS end_ms,
       max(epoch_us("timestamp")) // 1000 - min(epoch_us("timestamp")) // 1000 AS duration_ms,
       count(*) AS points
FROM {src} WHERE {_TIMED}
GROUP BY ride_id
"""


def pickup_location_sql(src: str) -> str:
    return f"""
WITH t AS (SELECT * FROM {src} WHERE {_TIMED}),
r AS (SELECT DISTINCT ride_id FROM t),
p AS (
  SELECT ride_id, latitude, longitude, "timestamp",
         row_number() OVER (PARTITION BY ride_id ORDER BY {_ORDER}) AS rn
  FROM t WHERE ride_status = 'pickup'
)
SELECT r.ride_id, p.latitude AS pickup_latitude, p.longitude AS pickup_longitude, p."timestamp" AS pickup_ts
FROM r LEFT JOIN p ON r.ride_id = p.ride_id AND p.rn = 1
"""


def start_location_sql(src: str) -> str:
    return f"""
WITH t AS (SELECT * FROM {src} WHERE {_TIMED}),
o AS (
  SELECT ride_id, latitude, longitude, coalesce(ride_status = 'pickup', false) AS is_p,
         row_number() OVER (PARTITION BY ride_id
                            ORDER BY CASE WHEN ride_status = 'pickup' THEN 0 ELSE 1 END, {_ORDER}) AS rn
  FROM t
)
SELECT ride_id, latitude, longitude, is_p AS from_pickup FROM o WHERE rn = 1
"""


def sessions_with_bounds_sql(src: str) -> str:
    """Gap sessions with their first and last time in microseconds."""
    return f"""
WITH t AS (SELECT *, epoch_us("timestamp") AS us FROM {src} WHERE {_TIMED}),
g AS (
  SELECT *, CASE WHEN lag(us) OVER (PARTITION BY ride_id ORDER BY us) IS NULL
                   OR us - lag(us) OVER (PARTITION BY ride_id ORDER BY us) > 45000000 THEN 1 ELSE 0 END AS nw
  FROM t
),
s AS (SELECT *, sum(nw) OVER (PARTITION BY ride_id ORDER BY us, nw DESC ROWS UNBOUNDED PRECEDING) AS sess FROM g),
o AS (
  SELECT *, row_number() OVER (PARTITION BY ride_id, sess
                               ORDER BY CASE WHEN ride_status = 'pickup' THEN 0 ELSE 1 END, {_ORDER}) AS rn
  FROM s
)
SELECT ride_id AS sessionId,
       max(CASE WHEN rn = 1 THEN latitude END) AS latitude,
       max(CASE WHEN rn = 1 THEN longitude END) AS longitude,
       min(us) // 1000 AS startTimestamp, max(us) // 1000 - min(us) // 1000 AS durationMs,
       count(*) AS points, min(us) AS start_us, max(us) AS end_us, sum(CAST(meter_increment AS DOUBLE)) AS revenue
FROM o GROUP BY ride_id, sess
"""


RIDE_SPAN_SQL = ride_span_sql("ride_points")
PICKUP_LOCATION_SQL = pickup_location_sql("ride_points")
START_LOCATION_SQL = start_location_sql("ride_points")

RIDE_SESSIONS_BY_GAP_SQL = f"""
SELECT sessionId, latitude, longitude, startTimestamp, durationMs, points
FROM ({sessions_with_bounds_sql("ride_points")})
"""

BUSIEST_PICKUPS_SQL = f"""
WITH s AS ({RIDE_SESSIONS_BY_GAP_SQL}),
c AS (SELECT {sql_cell_index('latitude')} AS li, {sql_cell_index('longitude')} AS oi FROM s WHERE {SQL_HAS_COORDS})
SELECT {sql_cell_key('li', 'oi')} AS key, {sql_cell_centre('li')} AS latitude, {sql_cell_centre('oi')} AS longitude,
       count(*) AS sessions
FROM c GROUP BY li, oi
"""

REVENUE_BY_PICKUP_CELL_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ride_points),
s AS ({sessions_with_bounds_sql("d")}),
c AS (SELECT start_us // {HOUR_US} AS w, {sql_cell_index('latitude')} AS li, {sql_cell_index('longitude')} AS oi, revenue
      FROM s WHERE {SQL_HAS_COORDS})
SELECT make_timestamp(w * {HOUR_US}) AS window_start, make_timestamp((w + 1) * {HOUR_US}) AS window_end,
       {sql_cell_key('li', 'oi')} AS key, {sql_cell_centre('li')} AS latitude, {sql_cell_centre('oi')} AS longitude,
       count(*) AS sessions, sum(revenue) AS revenue
FROM c GROUP BY w, li, oi
"""

TOP_PICKUP_CELLS_SQL = f"""
WITH b AS ({BUSIEST_PICKUPS_SQL})
SELECT CAST(row_number() OVER (ORDER BY sessions DESC, key ASC) AS INTEGER) AS rank,
       key, latitude, longitude, sessions
FROM b ORDER BY sessions DESC, key ASC LIMIT 10
"""

ACTIVE_PICKUP_HEATMAP_SQL = f"""
WITH s AS ({sessions_with_bounds_sql("ride_points")}),
c AS (
  SELECT {sql_cell_index('latitude')} AS li, {sql_cell_index('longitude')} AS oi,
         startTimestamp * 1000 AS a, end_us + 45000000 AS e
  FROM s WHERE {SQL_HAS_COORDS}
),
m AS (SELECT li, oi, unnest(generate_series(a // 60000000, (e - 1) // 60000000)) AS w FROM c)
SELECT make_timestamp(w * 60000000) AS window_start, make_timestamp((w + 1) * 60000000) AS window_end,
       {sql_cell_key('li', 'oi')} AS key, {sql_cell_centre('li')} AS latitude, {sql_cell_centre('oi')} AS longitude,
       count(*) AS active_sessions
FROM m GROUP BY w, li, oi
"""

ACTIVE_RIDES_PER_MINUTE_SQL = f"""
WITH s AS ({sessions_with_bounds_sql("ride_points")}),
m AS (
  SELECT sessionId, start_us // 60000000 AS sw,
         unnest(generate_series(start_us // 60000000, (end_us + 45000000 - 1) // 60000000)) AS w
  FROM s
)
SELECT make_timestamp(w * 60000000) AS window_start, count(*) AS active_sessions,
       count(*) FILTER (WHERE sw = w) AS started, count(DISTINCT sessionId) AS rides
FROM m GROUP BY w
"""

RIDE_SUMMARY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ride_points WHERE {_TIMED}),
a AS (
  SELECT ride_id, min(epoch_us("timestamp")) // 1000 AS start_ms, max(epoch_us("timestamp")) // 1000 AS end_ms,
         count(*) AS points, coalesce(bool_or(ride_status = 'dropoff'), false) AS has_dropoff,
         sum(CAST(meter_increment AS DOUBLE)) AS revenue
  FROM d GROUP BY ride_id
),
p AS ({pickup_location_sql("d")}),
st AS ({start_location_sql("d")}),
ss AS (SELECT sessionId AS ride_id, count(*) AS sessions FROM ({sessions_with_bounds_sql("d")}) GROUP BY sessionId)
SELECT a.ride_id, a.start_ms, a.end_ms, a.end_ms - a.start_ms AS duration_ms, a.points,
       p.pickup_latitude, p.pickup_longitude, st.latitude AS start_latitude, st.longitude AS start_longitude,
       a.has_dropoff, a.revenue, ss.sessions
FROM a JOIN p USING (ride_id) JOIN st USING (ride_id) JOIN ss USING (ride_id)
"""

SESSION_REPLAY_BY_ARRIVAL_SQL = f"""
WITH t AS (
  SELECT *, epoch_us("timestamp") AS us, epoch_us(arrival_ts) // 1000000 AS b FROM ride_points WHERE {_TIMED}
),
pb AS (SELECT ride_id, b, min(us) AS s_us, max(us) AS e_us FROM t GROUP BY ride_id, b),
fp AS (
  SELECT ride_id, b, latitude, longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY ride_id, b ORDER BY {_ORDER}) AS rn FROM t
  ) WHERE rn = 1
),
pk AS (
  SELECT ride_id, b, latitude, longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY ride_id, b ORDER BY {_ORDER}) AS rn FROM t WHERE ride_status = 'pickup'
  ) WHERE rn = 1
),
j AS (
  SELECT pb.*, {{'lat': fp.latitude, 'lon': fp.longitude}} AS first_loc,
         CASE WHEN pk.ride_id IS NOT NULL THEN {{'lat': pk.latitude, 'lon': pk.longitude}} END AS pick_loc
  FROM pb JOIN fp USING (ride_id, b) LEFT JOIN pk USING (ride_id, b)
),
g AS (
  SELECT *, CASE WHEN lag(b) OVER (PARTITION BY ride_id ORDER BY b) IS NULL
                   OR b - lag(b) OVER (PARTITION BY ride_id ORDER BY b) > 46 THEN 1 ELSE 0 END AS nw
  FROM j
),
s AS (SELECT *, sum(nw) OVER (PARTITION BY ride_id ORDER BY b ROWS UNBOUNDED PRECEDING) AS sess FROM g),
r AS (
  SELECT *,
         first_value(s_us) OVER ws AS start_us,
         max(e_us) OVER ws AS end_us,
         coalesce(last_value(pick_loc IGNORE NULLS) OVER ws, first_value(first_loc) OVER ws) AS loc,
         max(b) OVER (PARTITION BY ride_id, sess) AS last_b
  FROM s
  WINDOW ws AS (PARTITION BY ride_id, sess ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT make_timestamp(b * 1000000) AS batch_start, ride_id AS sessionId, loc.lat AS latitude, loc.lon AS longitude,
       start_us // 1000 AS startTimestamp, end_us // 1000 - start_us // 1000 AS durationMs, false AS expired
FROM r
UNION ALL
SELECT make_timestamp((b + 46) * 1000000), ride_id, loc.lat, loc.lon,
       start_us // 1000, end_us // 1000 - start_us // 1000, true
FROM r WHERE b = last_b
"""

RIDE_GAP_PROFILE_SQL = f"""
WITH t AS (SELECT ride_id, epoch_us("timestamp") AS us FROM ride_points WHERE {_TIMED}),
g AS (SELECT ride_id, us - lag(us) OVER (PARTITION BY ride_id ORDER BY us) AS gap FROM t)
SELECT ride_id, count(*) AS points,
       count(*) FILTER (WHERE gap > 45000000) AS gaps_over_45s,
       count(*) FILTER (WHERE gap > 300000000) AS gaps_over_5m,
       count(*) FILTER (WHERE gap > 1800000000) AS gaps_over_30m,
       max(CASE WHEN gap > 45000000 THEN gap END) / 1e6 AS longest_gap_s
FROM g GROUP BY ride_id
"""
