"""Live ride sessions that expire by event time, so every replay gives the same ones.

A session is a run of a ride's points without a gap of more than 45 s, as in
``operators.sessions.ride_sessions_by_gap``.  The watermark trails the latest
event time of all earlier triggers.  Points at or behind it are dropped, so a
session that ended a whole gap before it can never grow again: a timer then
emits it once more as expired and its state goes.

Points may come out of order, so a late one can open a session before others,
move a session's start or close the gap between two.  A session is known by
its start; when that start no longer stands, the session is withdrawn.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ridewire.functions import timefn
from ridewire.schemas import SESSION_UPDATE
from ridewire.session import ship_package
from ridewire.streaming.ride_sessions import KEY_FIELDS, _coordinate, session_inputs

UPDATE = T.StructType(SESSION_UPDATE.fields + [T.StructField("withdrawn", T.BooleanType())])

# The place of a session is its first pickup's, else its first point's.  A
# point is kept as its sort key, from which its coordinates are read back.
PLACE = [("not_pickup", "int"), ("ts", "long"), ("k", "long"), ("lat_v", "double"), ("lon_cls", "int"), ("lon_v", "double")]
STATE = "start long, end long, " + ", ".join(f"{name} {kind}" for name, kind in PLACE)


def join_sessions(spans: list[tuple], gap_us: int) -> list[tuple]:
    """Spans ``(start, end, *place)`` in order, those at most ``gap_us`` apart joined into one."""
    joined: list[tuple] = []
    for span in sorted(spans):
        if joined and span[0] - joined[-1][1] <= gap_us:
            start, end, *place = joined[-1]
            joined[-1] = (start, max(end, span[1]), *min(tuple(place), span[2:]))
        else:
            joined.append(span)
    return joined


class SessionKeeper(StatefulProcessor):
    """The open sessions of each ride, each with a timer no later than its expiry."""

    def __init__(self, gap_us: int):
        self.gap_us = gap_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.sessions = handle.getListState("sessions", STATE)

    def _expiry_ms(self, session: tuple) -> int:
        return -(-(session[1] + self.gap_us) // 1000)

    def _row(self, ride: str, session: tuple, expired: bool = False, withdrawn: bool = False) -> Row:
        start, end, _, _, k, lat, lon_class, lon = session
        start_ms = start // 1000
        return Row(sessionId=ride, latitude=_coordinate(k & 3, lat), longitude=_coordinate(lon_class, lon), startTimestamp=start_ms,
                   durationMs=end // 1000 - start_ms, expired=expired, withdrawn=withdrawn)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        watermark_us = timerValues.getCurrentWatermarkInMs() * 1000
        # points in one gap-wide bucket always belong together, so a ride's points are never held
        spans: dict[int, tuple] = {}
        for _, *point, is_pickup in rows:  # by position: names are slow to look up, and one ride can have most points
            ts = point[0]
            if watermark_us > 0 and ts <= watermark_us:
                continue
            place = (0 if is_pickup else 1, *point)
            known = spans.get(ts // self.gap_us)
            spans[ts // self.gap_us] = (ts, ts, *place) if known is None else (
                min(known[0], ts), max(known[1], ts), *min(known[2:], place))
        if not spans:
            return
        before = [tuple(s) for s in self.sessions.get()]
        after = join_sessions([*before, *spans.values()], self.gap_us)
        self.sessions.put(after)
        starts = {s[0] // 1000 for s in after}
        for session in before:
            if session[0] // 1000 not in starts:
                yield self._row(key[0], session, withdrawn=True)
        for session in after:
            if session not in before:
                self.handle.registerTimer(self._expiry_ms(session))
                yield self._row(key[0], session)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        watermark = timerValues.getCurrentWatermarkInMs()
        open_sessions = []
        for session in map(tuple, self.sessions.get()):
            if self._expiry_ms(session) <= watermark:
                yield self._row(key[0], session, expired=True)
            else:
                open_sessions.append(session)
        if open_sessions:
            self.sessions.put(open_sessions)
        else:
            self.sessions.clear()


def event_time_session_updates(rides: DataFrame, timeout: str = "45 seconds", watermark: str = "30 seconds") -> DataFrame:
    """Snapshots of the sessions that each trigger changes, expires or withdraws."""
    ship_package(rides.sparkSession)
    marked = rides.withWatermark("timestamp", watermark)
    # points without a ride move the watermark too: a condition on the id alone would drop them before it
    timed = marked.withColumn("ride_id", F.when(F.col("timestamp").isNotNull(), F.col("ride_id")))
    points = session_inputs(timed).select("sessionId", *KEY_FIELDS, "is_pickup")
    return points.groupBy("sessionId").transformWithState(
        SessionKeeper(timefn.duration_micros(timeout)), UPDATE, "Update", "EventTime")


def current_sessions(changelog: DataFrame) -> DataFrame:
    """The latest state of every session that was not withdrawn."""
    columns = [c for c in UPDATE.names if c not in ("sessionId", "startTimestamp")]
    latest = changelog.groupBy("sessionId", "startTimestamp").agg(F.max(F.struct("batch_id", "expired", *(c for c in columns if c != "expired"))).alias("s"))
    return latest.where(~F.col("s.withdrawn")).select(
        "sessionId", "s.latitude", "s.longitude", "startTimestamp", "s.durationMs", "s.expired")
