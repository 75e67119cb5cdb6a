"""Approximate jobs stay within their error bounds; monitors add up."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridewire.plans import batch
from tests.test_payloads import _python_reason

FOLDERS = ["sf0.01", "odd"]


def _base(sf01: str, folder: str) -> str:
    return os.path.join(os.path.dirname(sf01), folder)


def _check_distinct(approx: np.ndarray, exact: np.ndarray) -> None:
    err = np.abs(approx - exact) / np.maximum(exact, 1)
    assert (err <= 0.10).all(), float(err.max())
    assert (err <= 0.05).mean() >= 0.95


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_rides_per_cell(spark, sf01, folder):
    base = _base(sf01, folder)
    got = batch.approx_rides_per_cell(spark, base).toPandas().set_index("key")
    pts = batch._points(spark, base).where(
        "ride_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL "
        "AND NOT isnan(latitude) AND NOT isnan(longitude)"
    )
    cells = batch.point_cells(spark, base).where(F.col("ride_id").isNotNull())
    exact = cells.groupBy("key").agg(F.count_distinct("ride_id").alias("r"), F.count(F.lit(1)).alias("n")).toPandas().set_index("key")
    assert set(got.index) == set(exact.index)
    exact = exact.loc[got.index]
    assert (got["points"].to_numpy() == exact["n"].to_numpy()).all()
    assert int(got["points"].sum()) == pts.count()
    _check_distinct(got["rides_approx"].to_numpy(), exact["r"].to_numpy())


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_rides_per_minute(spark, sf01, folder):
    base = _base(sf01, folder)
    got = batch.approx_rides_per_minute(spark, base).toPandas().set_index("window_start")
    rows = batch._points(spark, base).where("ride_id IS NOT NULL AND timestamp IS NOT NULL")
    exact = (
        rows.groupBy(F.window("timestamp", "1 minute").start.alias("window_start"))
        .agg(F.count_distinct("ride_id").alias("r"), F.count(F.lit(1)).alias("n"))
        .toPandas()
        .set_index("window_start")
        .loc[got.index]
    )
    assert (got["points"].to_numpy() == exact["n"].to_numpy()).all()
    _check_distinct(got["rides_approx"].to_numpy(), exact["r"].to_numpy())


def _rank_ok(values: np.ndarray, q: float, got: float) -> bool:
    ordered = np.sort(values)
    n = len(ordered)
    target = math.ceil(q * n)
    slack = max(1, math.ceil(0.01 * n))
    ranks = np.nonzero(ordered == got)[0] + 1
    return len(ranks) > 0 and bool(np.any(np.abs(ranks - target) <= slack))


@pytest.mark.parametrize("folder", FOLDERS)
def test_session_duration_quantiles(spark, sf01, folder):
    base = _base(sf01, folder)
    (row,) = batch.session_duration_quantiles(spark, base).collect()
    durations = batch.ride_sessions_by_gap(spark, base).toPandas()["durationMs"].to_numpy()
    assert row.sessions == len(durations)
    assert row.max_duration_ms == durations.max()
    assert row.mean_duration_ms == pytest.approx(durations.mean())
    for q, got in [(0.5, row.p50_duration_ms), (0.9, row.p90_duration_ms), (0.99, row.p99_duration_ms)]:
        assert _rank_ok(durations, q, got), (q, got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_arrival_delay_quantiles(spark, sf01, folder):
    base = _base(sf01, folder)
    got = batch.arrival_delay_quantiles(spark, base).toPandas()
    pts = batch._points(spark, base).where("timestamp IS NOT NULL").select(
        F.window("arrival_ts", "1 minute").start.alias("w"),
        ((F.unix_micros("arrival_ts") - F.unix_micros("timestamp")) / 1e6).alias("d"),
    ).toPandas()
    groups = {k: g["d"].to_numpy() for k, g in pts.groupby("w")}
    assert len(got) == len(groups)
    for r in got.itertuples():
        d = groups[r.window_start]
        assert r.points == len(d) and r.max_delay_s == d.max()
        for q, v in [(0.5, r.p50_delay_s), (0.9, r.p90_delay_s), (0.99, r.p99_delay_s)]:
            assert _rank_ok(d, q, v), (r.window_start, q, v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_reject_rate_per_minute(spark, sf01, folder):
    base = _base(sf01, folder)
    got = batch.reject_rate_per_minute(spark, base).toPandas()
    msgs = batch._messages(spark, base).where("topic = 'test'").select(
        F.window("timestamp", "1 minute").start.alias("w"), "value"
    ).toPandas()
    msgs["outcome"] = [_python_reason(v) or "valid" for v in msgs["value"]]
    expected = msgs.groupby(["w", "outcome"]).size()
    assert len(got) == len(expected)
    for r in got.itertuples():
        assert r.messages == expected[(r.window_start, r.outcome)]
    shares = got.groupby("window_start")["share"].sum()
    assert np.allclose(shares.to_numpy(), 1.0)
