"""Invariants of the batch jobs over generated point sets (made-up rides)."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridewire.operators import sessions
from ridewire.schemas import RIDE_POINT

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

point = st.tuples(
    st.sampled_from(["a", "b", "c", None]),
    st.one_of(st.none(), st.integers(0, 50)),
    st.one_of(st.none(), st.just(float("nan")), st.floats(40.6, 40.9, allow_nan=False)),
    st.one_of(st.none(), st.floats(-74.05, -73.75, allow_nan=False)),
    st.one_of(st.none(), st.integers(0, 600)),
    st.one_of(st.none(), st.sampled_from([0.0, 0.25, 1.5, -0.5])),
    st.sampled_from(["pickup", "enroute", "dropoff", "Pickup", None]),
    st.integers(0, 600),
)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, rows):
    data = [
        (r, i, la, lo, None if t is None else T0 + dt.timedelta(seconds=t), 1.0, inc, stt, 1,
         T0 + dt.timedelta(seconds=a))
        for r, i, la, lo, t, inc, stt, a in rows
    ]
    return spark.createDataFrame(data, RIDE_POINT)


@SETTINGS
@given(rows=st.lists(point, min_size=1, max_size=40))
def test_sessions_partition_each_ride(spark, rows):
    df = _frame(spark, rows)
    split = sessions.ride_sessions_by_gap(df)
    per_ride = split.groupBy("sessionId").agg(F.sum("points").alias("n")).collect()
    expected = {
        r["ride_id"]: r["count"]
        for r in df.where("ride_id IS NOT NULL AND timestamp IS NOT NULL").groupBy("ride_id").count().collect()
    }
    assert {r.sessionId: r.n for r in per_ride} == expected
    spans = sessions.ride_span(df).collect()
    firsts = split.groupBy("sessionId").agg(F.min("startTimestamp").alias("s")).collect()
    assert {r.ride_id: r.start_ms for r in spans} == {r.sessionId: r.s for r in firsts}


@SETTINGS
@given(rows=st.lists(point, min_size=1, max_size=30), data=st.data())
def test_results_do_not_depend_on_row_order(spark, rows, data):
    shuffled = data.draw(st.permutations(rows))
    a = sessions.ride_sessions_by_gap(_frame(spark, rows)).toPandas()
    b = sessions.ride_sessions_by_gap(_frame(spark, shuffled)).toPandas()
    key = ["sessionId", "startTimestamp"]
    a = a.sort_values(key).reset_index(drop=True)
    b = b.sort_values(key).reset_index(drop=True)
    assert a.fillna(-1).equals(b.fillna(-1))


@SETTINGS
@given(rows=st.lists(point, min_size=1, max_size=40), spread=st.integers(1, 60))
def test_gap_profile_matches_brute_force(spark, rows, spread):
    stretched = [(r, i, la, lo, None if t is None else t * spread, inc, s, a) for r, i, la, lo, t, inc, s, a in rows]
    got = {r.ride_id: r for r in sessions.ride_gap_profile(_frame(spark, stretched)).collect()}
    times: dict = {}
    for r, _, _, _, t, _, _, _ in stretched:
        if r is not None and t is not None:
            times.setdefault(r, []).append(t)
    assert set(got) == set(times)
    for ride, ts in times.items():
        ts.sort()
        gaps = [b - a for a, b in zip(ts, ts[1:])]
        row = got[ride]
        assert row.points == len(ts)
        assert row.gaps_over_45s == sum(g > 45 for g in gaps)
        assert row.gaps_over_5m == sum(g > 300 for g in gaps)
        assert row.gaps_over_30m == sum(g > 1800 for g in gaps)
        longest = max((g for g in gaps if g > 45), default=None)
        assert row.longest_gap_s == (None if longest is None else float(longest))
