"""Reading the landed changelog of the live ride-session job.

The live job writes one snapshot per session per micro-batch that touched
it (update mode), plus a final ``expired`` snapshot on timeout.  The
current view of a session is its snapshot with the greatest ``batch_id``.
That is a ``max`` over a struct led by ``batch_id``: a map-side-combinable
aggregate, so a session with very many snapshots is combined before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewire.functions import grid
from ridewire.operators.cells import SQL_HAS_COORDS, sql_cell_centre, sql_cell_index, sql_cell_key

SNAPSHOT_FIELDS = ["latitude", "longitude", "startTimestamp", "durationMs", "expired"]


def current_session_view(updates: DataFrame) -> DataFrame:
    """Per sessionId: its latest snapshot (greatest batch_id), expired ones kept."""
    latest = updates.groupBy("sessionId").agg(
        F.max(F.struct("batch_id", *SNAPSHOT_FIELDS)).alias("s")
    )
    return latest.select("sessionId", *[F.col(f"s.{f}").alias(f) for f in SNAPSHOT_FIELDS],
                         F.col("s.batch_id").alias("batch_id"))


def completed_sessions(updates: DataFrame) -> DataFrame:
    """Sessions that ended by timeout: each distinct expired snapshot once."""
    return (
        updates.where(F.col("expired"))
        .select("sessionId", "latitude", "longitude", "startTimestamp", "durationMs", "batch_id")
        .distinct()
    )


def live_busiest_pickups(current: DataFrame) -> DataFrame:
    """Open sessions per pickup cell, from the current session view."""
    open_now = current.where(~F.col("expired") & grid.has_coordinates())
    counts = grid.with_cell_index(open_now).groupBy("lat_idx", "lon_idx").agg(
        F.count(F.lit(1)).alias("open_sessions")
    )
    return counts.select(*grid.cell_columns(), "open_sessions")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

CURRENT_SESSION_VIEW_SQL = """
SELECT sessionId, latitude, longitude, startTimestamp, durationMs, expired, batch_id FROM (
  SELECT *, row_number() OVER (PARTITION BY sessionId ORDER BY batch_id DESC) AS rn FROM session_updates
) WHERE rn = 1
"""

COMPLETED_SESSIONS_SQL = """
SELECT DISTINCT sessionId, latitude, longitude, startTimestamp, durationMs, batch_id
FROM session_updates WHERE expired
"""

LIVE_BUSIEST_PICKUPS_SQL = f"""
WITH c AS ({CURRENT_SESSION_VIEW_SQL}),
k AS (
  SELECT {sql_cell_index('latitude')} AS li, {sql_cell_index('longitude')} AS oi
  FROM c WHERE NOT expired AND {SQL_HAS_COORDS}
)
SELECT {sql_cell_key('li', 'oi')} AS key, {sql_cell_centre('li')} AS latitude, {sql_cell_centre('oi')} AS longitude,
       count(*) AS open_sessions
FROM k GROUP BY li, oi
"""
