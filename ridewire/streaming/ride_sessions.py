"""Live ride sessions: one state row per ride, a snapshot per touched batch.

Per ride and micro-batch the state function needs only four facts: the
earliest and latest event time, the first point and the first pickup (in
the point order of ``functions.ordering``).  Those combine associatively,
so every micro-batch is first folded per ride inside each input partition
(``mapInPandas``, before the shuffle) and the state function only merges
a few partial rows per ride.  A ride that sends a large share of the
stream therefore never ships all of its points to one task.

State machine, per ride and micro-batch:

* no state: location is the batch's first pickup, else its first point;
  start and end are the batch's earliest and latest times;
* with state: a pickup in the batch replaces the location, the start is
  kept (a late point never lowers it), the end becomes the larger;
* no input for the timeout (processing time): emit the last snapshot with
  ``expired`` true and drop the state, so a later point opens a new session.

A dropoff does not end a session.  Rows without ride id or time are
dropped before the state (a null would otherwise stop the query).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ridewire.functions import timefn
from ridewire.functions.ordering import PICKUP
from ridewire.schemas import SESSION_UPDATE
from ridewire.session import ship_package

# Sort-key columns of a point, compared in order: time; then ``k``, which
# packs point_idx's null flag, point_idx and the latitude's class into one
# long (order preserved); then latitude, the longitude's class and
# longitude.  A class is 0 for a number, 1 for NaN and 2 for null, so nulls
# sort last and NaN after numbers.  The coordinates are read back from
# these columns, which keeps the rows the state function receives narrow.
KEY_FIELDS = ["ts", "k", "lat_v", "lon_cls", "lon_v"]

PARTIAL = T.StructType(
    [T.StructField("sessionId", T.StringType()), T.StructField("min_us", T.LongType()),
     T.StructField("max_us", T.LongType())]
    + [
        T.StructField(f"{p}_{f}", t)
        for p in ("f", "p")
        for f, t in [
            ("ts", T.LongType()), ("k", T.LongType()), ("lat_v", T.DoubleType()),
            ("lon_cls", T.IntegerType()), ("lon_v", T.DoubleType()),
        ]
    ]
)

# start, end and deadline in milliseconds, and the key of the point the session is placed at
STATE = "start_ms long, end_ms long, deadline_ms long, k long, lat_v double, lon_cls int, lon_v double"


def _class(c: str) -> F.Column:
    """0 for a number, 1 for NaN, 2 for null: numbers first, NaN next, nulls last."""
    return F.when(F.col(c).isNull(), 2).when(F.isnan(F.col(c)), 1).otherwise(0)


def session_inputs(rides: DataFrame) -> DataFrame:
    """Ride rows as the columns the session fold uses; rows without id or time dropped."""
    timed = rides.where(F.col("ride_id").isNotNull() & F.col("timestamp").isNotNull())
    idx_null = F.when(F.col("point_idx").isNull(), 1).otherwise(0).cast("bigint")
    idx = F.coalesce(F.col("point_idx").cast("bigint"), F.lit(0)) + F.lit(2**31)
    packed = idx_null * F.lit(2**34) + idx * F.lit(4) + _class("latitude").cast("bigint")
    return timed.select(
        F.col("ride_id").alias("sessionId"),
        timefn.micros("timestamp").alias("ts"),
        packed.alias("k"),
        F.when(_class("latitude") == 0, F.col("latitude").cast("double")).otherwise(0.0).alias("lat_v"),
        _class("longitude").alias("lon_cls"),
        F.when(_class("longitude") == 0, F.col("longitude").cast("double")).otherwise(0.0).alias("lon_v"),
        F.coalesce(F.col("ride_status") == F.lit(PICKUP), F.lit(False)).alias("is_pickup"),
    )


def _coordinate(cls: int, value: float):
    return None if cls == 2 else (float("nan") if cls == 1 else float(value))


def _firsts(rows: pd.DataFrame, prefix: str) -> pd.DataFrame:
    """First row per session by the point order, with its key columns."""
    cols = [f"{prefix}{k}" for k in KEY_FIELDS]
    ordered = rows.sort_values(["sessionId", *cols], kind="mergesort")
    return ordered.drop_duplicates("sessionId", keep="first")[["sessionId", *cols]]


def _combine(parts: pd.DataFrame) -> pd.DataFrame:
    """Merge partial rows into one row per session."""
    spans = parts.groupby("sessionId", sort=False).agg(min_us=("min_us", "min"), max_us=("max_us", "max"))
    firsts = _firsts(parts, "f_")
    pickups = _firsts(parts[parts["p_ts"].notna()], "p_")
    out = spans.reset_index().merge(firsts, on="sessionId", how="left").merge(
        pickups, on="sessionId", how="left"
    )
    return out[[f.name for f in PARTIAL.fields]]


def _as_partials(raw: pd.DataFrame) -> pd.DataFrame:
    """Each raw point as a partial row: its own first point, and pickup if it is one."""
    out = pd.DataFrame({"sessionId": raw["sessionId"], "min_us": raw["ts"], "max_us": raw["ts"]})
    pick = raw["is_pickup"].astype(bool)
    for k in KEY_FIELDS:
        out[f"f_{k}"] = raw[k]
        out[f"p_{k}"] = raw[k].where(pick)
    return out


def fold_partitions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map-side combine: one partial row per session per Arrow batch."""
    for raw in batches:
        if len(raw):
            yield _combine(_as_partials(raw))


def fold_rides(inputs: DataFrame) -> DataFrame:
    """Partial per-session summaries of ``session_inputs`` rows, before the shuffle."""
    return inputs.mapInPandas(fold_partitions, PARTIAL)


def _first_place(parts: list[Row], prefix: str) -> tuple | None:
    """Key of the first point among partial rows, None when none has one."""
    keys = [tuple(p[f"{prefix}{f}"] for f in KEY_FIELDS) for p in parts if p[f"{prefix}ts"] is not None]
    return min(keys, default=None)


class RideSession(StatefulProcessor):
    """The open session of each ride.

    A ride has one timer at a time.  Input only moves the session's deadline; a
    timer that fires before the deadline is set anew for it.
    """

    def __init__(self, timeout_ms: int):
        self.timeout_ms = timeout_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.session = handle.getValueState("session", STATE)

    def _snapshot(self, ride: str, session: tuple, expired: bool = False) -> Row:
        start_ms, end_ms, _, k, lat, lon_class, lon = session
        return Row(sessionId=ride, latitude=_coordinate(k & 3, lat), longitude=_coordinate(lon_class, lon),
                   startTimestamp=start_ms, durationMs=end_ms - start_ms, expired=expired)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        parts = list(rows)
        if not parts:
            return
        deadline = timerValues.getCurrentProcessingTimeInMs() + self.timeout_ms
        start_ms, end_ms = min(p.min_us for p in parts) // 1000, max(p.max_us for p in parts) // 1000
        pickup = _first_place(parts, "p_")
        known = self.session.get()
        if known is None:
            place = (pickup or _first_place(parts, "f_"))[1:]
            self.handle.registerTimer(deadline)
        else:
            start_ms, end_ms = known[0], max(known[1], end_ms)
            place = pickup[1:] if pickup else tuple(known)[3:]
        session = (start_ms, end_ms, deadline, *place)
        self.session.update(session)
        yield self._snapshot(key[0], session)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        session = self.session.get()
        if session is None:
            return
        if session[2] > timerValues.getCurrentProcessingTimeInMs():
            self.handle.registerTimer(session[2])
            return
        self.session.clear()
        yield self._snapshot(key[0], tuple(session), expired=True)


def ride_session_updates(rides: DataFrame, timeout: str = "45 seconds") -> DataFrame:
    """Session snapshots of a ride stream (update mode, processing-time timeout)."""
    timeout_ms = timefn.duration_micros(timeout) // 1000
    ship_package(rides.sparkSession)
    partials = fold_rides(session_inputs(rides))
    return partials.groupBy("sessionId").transformWithState(RideSession(timeout_ms), SESSION_UPDATE, "Update", "ProcessingTime")
