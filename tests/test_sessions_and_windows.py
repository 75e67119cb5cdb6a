"""Sessions, grid cells and sliding windows on small hand-built inputs."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ridewire.functions import grid
from ridewire.operators import devices, offsets, revenue, sessions
from ridewire.schemas import RIDE_POINT
from ridewire.streaming import ride_sessions

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def points_df(spark, rows):
    """rows: (ride_id, point_idx, lat, lon, t_seconds, increment, status, arrival_seconds)."""
    data = [
        (r, i, la, lo, None if t is None else at(t), 0.0, inc, st, 1, at(a if a is not None else (t or 0)))
        for r, i, la, lo, t, inc, st, a in rows
    ]
    return spark.createDataFrame(data, RIDE_POINT)


@pytest.mark.parametrize(
    "x, idx, centre",
    [
        (40.7512, 8150, "40.7525"), (40.7549, 8150, "40.7525"), (40.75, 8150, "40.7525"),
        (40.7551, 8151, "40.757496"), (40.755, 8151, "40.757496"), (40.76, 8152, "40.762497"),
        (40.51, 8102, "40.512497"), (-73.9876, -14798, "-73.9875"), (-73.9849, -14797, "-73.9825"),
        (-74.0, -14800, "-73.9975"), (0.0, 0, "0.0025"), (-0.001, -1, "-0.0025"),
    ],
)
def test_grid_cell_values(spark, x, idx, centre):
    row = (
        spark.range(1)
        .select(F.lit(x).cast("float").alias("x"))
        .select(grid.cell_index("x").alias("i"))
        .select("i", grid.cell_centre("i").cast("string").alias("c"))
        .first()
    )
    assert (row.i, row.c) == (idx, centre)


def test_rolling_revenue_windows(spark):
    df = points_df(spark, [
        ("r1", i, 40.75, -73.98, t, amt, "enroute", t) for i, (t, amt) in enumerate([(0, 1.0), (2, 2.0), (4, 4.0), (61, 8.0)])
    ])
    got = {int((r.window_start - T0.replace(tzinfo=None)).total_seconds()): r.dollar_per_minute for r in revenue.rolling_revenue(df).collect()}
    assert len(got) == 40
    ends = {s + 60: v for s, v in got.items()}
    assert ends[3] == 3.0
    assert all(ends[e] == 7.0 for e in range(6, 61, 3))
    assert ends[63] == 12.0
    assert all(ends[e] == 8.0 for e in range(66, 121, 3))


def test_event_time_revenue_counts_each_row_six_times(spark):
    df = points_df(spark, [("r1", i, 40.75, -73.98, t, 0.5, "enroute", t) for i, t in enumerate([5, 15, 150, 151])])
    out = revenue.event_time_revenue(df).toPandas()
    assert out["points"].sum() == 24
    assert out["revenue"].sum() == pytest.approx(12.0)


def test_sessions_split_on_gaps_over_45s(spark):
    df = points_df(spark, [
        ("r1", 1, 1.0, 1.0, 0, 0.0, "enroute", 0),
        ("r1", 2, 2.0, 2.0, 45, 0.0, "enroute", 45),
        ("r1", 3, 3.0, 3.0, 91, 0.0, "enroute", 91),
        ("r1", 3, 3.0, 3.0, 91, 0.0, "enroute", 91),
    ])
    out = sorted(sessions.ride_sessions_by_gap(df).collect(), key=lambda r: r.startTimestamp)
    assert [(r.durationMs, r.points) for r in out] == [(45000, 2), (0, 2)]


def test_session_start_location_prefers_first_pickup(spark):
    # The seven events of the trace below, as one stored ride.
    events = [(5, "enroute", 1.0), (10, "enroute", 2.0), (0, "pickup", 3.0), (40, "dropoff", 4.0),
              (41, "pickup", 5.0), (42, "pickup", 6.0), (20, "enroute", 7.0)]
    df = points_df(spark, [("r1", i, c, c, t, 0.0, s, t) for i, (t, s, c) in enumerate(events)])
    (row,) = sessions.ride_sessions_by_gap(df).collect()
    t0_ms = int(T0.timestamp() * 1000)
    assert (row.latitude, row.startTimestamp - t0_ms, row.durationMs) == (3.0, 0, 42000)


def test_first_point_order_puts_nulls_last_and_nan_after_numbers(spark):
    df = points_df(spark, [
        ("r1", None, 9.0, 9.0, 0, 0.0, "enroute", 0),
        ("r1", 2, float("nan"), 8.0, 0, 0.0, "enroute", 0),
        ("r1", 2, 7.0, 7.0, 0, 0.0, "enroute", 0),
    ])
    (row,) = sessions.start_location(df).collect()
    assert (row.latitude, row.longitude, row.from_pickup) == (7.0, 7.0, False)


def test_session_replay_by_arrival_trace(spark):
    # Batches are arrival seconds 0..5 (expiry after 46 quiet batches), places 1..7.
    rows = [
        ("r1", 1, 1.0, 1.0, 5, 0.0, "enroute", 0), ("r1", 2, 2.0, 2.0, 10, 0.0, "enroute", 0),
        ("r1", 3, 3.0, 3.0, 0, 0.0, "pickup", 1),
        ("r1", 4, 4.0, 4.0, 40, 0.0, "dropoff", 2),
        ("r1", 5, 5.0, 5.0, 41, 0.0, "pickup", 3), ("r1", 6, 6.0, 6.0, 42, 0.0, "pickup", 3),
        ("r1", 7, 7.0, 7.0, 20, 0.0, "enroute", 100),
    ]
    out = sessions.session_replay_by_arrival(points_df(spark, rows)).toPandas()
    out["b"] = (out["batch_start"] - pd.Timestamp(T0).tz_localize(None)).dt.total_seconds().astype(int)
    out["start"] = out["startTimestamp"] - int(T0.timestamp() * 1000)
    got = [tuple(x) for x in out.sort_values("b")[["b", "latitude", "start", "durationMs", "expired"]].itertuples(index=False)]
    assert got == [
        (0, 1.0, 5000, 5000, False),
        (1, 3.0, 5000, 5000, False),
        (2, 3.0, 5000, 35000, False),
        (3, 5.0, 5000, 37000, False),
        (49, 5.0, 5000, 37000, True),
        (100, 7.0, 20000, 0, False),
        (146, 7.0, 20000, 0, True),
    ]


class FakeHandle:
    """Stands in for Spark's state and timers in unit tests; it is its own clock."""

    def __init__(self):
        self.value, self.timers, self.now = None, [], 1_000

    def getValueState(self, name, schema):
        return self

    def get(self):
        return self.value

    def update(self, value):
        self.value = value

    def clear(self):
        self.value = None

    def registerTimer(self, ms):
        self.timers.append(ms)

    def getCurrentProcessingTimeInMs(self):
        return self.now


def _inputs(spark, events):
    df = points_df(spark, [("r1", i, c, c, t, 0.0, s, t) for i, (t, s, c) in enumerate(events)])
    rides = df.select("ride_id", "point_idx", "latitude", "longitude", "meter_increment", "timestamp", "ride_status")
    return ride_sessions.session_inputs(rides)


def test_session_state_machine_trace(spark):
    handle = FakeHandle()
    keeper = ride_sessions.RideSession(45_000)
    keeper.init(handle)
    t0 = int(T0.timestamp() * 1000)
    seen = []

    def note(snapshots):
        seen.extend((s.latitude, s.startTimestamp - t0, s.durationMs, s.expired) for s in snapshots)

    def send(events):
        rows = ride_sessions.fold_rides(_inputs(spark, events)).collect()
        note(keeper.handleInputRows(("r1",), iter(rows), handle))

    send([(5, "enroute", 1.0), (10, "enroute", 2.0)])
    send([(0, "pickup", 3.0)])
    send([(40, "dropoff", 4.0)])
    handle.now += 30_000
    send([(41, "pickup", 5.0), (42, "pickup", 6.0)])
    assert handle.timers == [46_000]
    handle.now = 46_000  # the timer fires, but the last input came 15 s ago
    note(keeper.handleExpiredTimer(("r1",), handle, None))
    assert handle.timers == [46_000, 76_000] and handle.value
    handle.now = 76_000
    note(keeper.handleExpiredTimer(("r1",), handle, None))
    assert handle.value is None
    send([(20, "enroute", 7.0)])
    assert seen == [
        (1.0, 5000, 5000, False),
        (3.0, 5000, 5000, False),
        (3.0, 5000, 35000, False),
        (5.0, 5000, 37000, False),
        (5.0, 5000, 37000, True),
        (7.0, 20000, 0, False),
    ]


def test_late_points_report_is_block_independent(spark, sf01):
    points = spark.read.parquet(f"{sf01}/ride_points.parquet")
    one = revenue.late_points_report(points).toPandas()
    many = revenue.late_points_report(points, block_us=700_000).toPandas()
    key = ["ride_id", "point_idx", "timestamp", "arrival_ts", "watermark", "closed_windows"]
    pd.testing.assert_frame_equal(
        one.sort_values(key).reset_index(drop=True), many.sort_values(key).reset_index(drop=True)
    )


def test_late_points_with_one_arrival_time_meet_earlier_arrivals_only(spark):
    # (event second, arrival second): the points of second 200 do not see each other
    times = [(100, 100), (500, 200), (0, 200), (300, 200), (400, 201), (None, 202)]
    points = points_df(spark, [("r", i, 40.7, -73.9, t, 0.1, "enroute", a) for i, (t, a) in enumerate(times)])
    found = {(r.point_idx, r.closed_windows) for r in revenue.late_points_report(points).collect()}
    # T0 is a whole minute: watermark 40 s for the points of second 200, then 440 s
    assert found == {(2, 4), (4, 4)}


def test_lag_counts_offsets_across_blocks_and_gaps(spark):
    offsets_present = [0, 1, 7, 8, 9, 32_767, 32_768, 32_769, 98_304, 98_310, 98_310]
    messages = spark.createDataFrame([("test", p, o) for p in (0, 3) for o in offsets_present] + [("other", 0, 5)], "topic string, partition int, offset long")
    resume = [0, 1, 8, 9, 10, 32_767, 32_768, 40_000, 98_305, 98_311, 500_000, -4]
    commits = spark.createDataFrame(
        [(f"g{r}", "test", 0, r, dt.datetime(2024, 5, 1)) for r in resume], "group_id string, topic string, partition int, offset long, committed_at timestamp")
    rows = offsets.consumer_lag(commits, messages).collect()
    assert len(rows) == 2 * len(resume)
    for row in rows:
        start = int(row.group_id[1:]) if row.partition == 0 else 0
        assert (row.resume_offset, row.end_offset, row.lag) == (start, 98_311, 98_311 - start)
        assert row.unread_messages == len({o for o in offsets_present if o >= start}), row


def test_stuck_devices_flags_only_the_idle_ride(spark):
    stuck = [("stuck", i, 40.7061, -73.9971, i * 10, 0.0, "enroute", i * 10) for i in range(120)]
    moving = [("moving", i, 40.70 + i * 0.003, -73.99, i * 10, 0.2, "enroute", i * 10) for i in range(120)]
    odd = [
        ("stuck", 500, None, -73.9971, 5, 0.0, "enroute", 5),
        ("stuck", 501, float("nan"), -73.9971, 6, 0.0, "enroute", 6),
        (None, 1, 40.7061, -73.9971, 7, 0.0, "enroute", 7),
        ("stuck", 502, 40.7061, -73.9971, None, 0.0, "enroute", 8),
    ]
    out = devices.stuck_devices(points_df(spark, stuck + moving + odd)).collect()
    assert [(r.ride_id, r.points, r.cells, r.cell_share, r.idle_share) for r in out] == [("stuck", 120, 1, 1.0, 1.0)]
