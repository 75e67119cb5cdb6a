"""Legs, flows, missing numbers and meter totals against plain Python, with one ride that holds most points.

All rides are made up for the tests.
"""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from ridewire.operators import losses, traffic
from ridewire.schemas import RIDE_POINT

START = datetime(2026, 5, 4, 6, tzinfo=timezone.utc)


def at(second: float) -> datetime:
    return START + timedelta(microseconds=round(second * 1e6))


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    rng = random.Random(11)
    made = []
    for ride, n in [("hot", 6000)] + [(f"r{i}", 25) for i in range(60)]:
        now, lat, lon = rng.uniform(0, 3000), 40.7, -73.95
        for idx in range(n):
            if rng.random() < 0.1:
                continue  # a lost point
            now += rng.choice([0, 0.000001, 0.7, 3, 12, 45, 45.1, 200]) if ride != "hot" else rng.choice([0, 0.2, 0.5])
            lat, lon = lat + rng.uniform(-0.002, 0.002), lon + rng.uniform(-0.002, 0.002)
            status = rng.choice(["pickup", "dropoff", "enroute", "enroute", " pickup", None])
            made.append(dict(ride_id=ride, point_idx=idx * (40_000_000 if ride == "r1" else 1), latitude=lat, longitude=lon,
                             timestamp=at(now), meter_reading=idx / 4, meter_increment=0.25, ride_status=status,
                             passenger_count=1, arrival_ts=at(now + 1)))
    for row in rng.sample(made, 400):
        made.append(row | {rng.choice(["ride_id", "point_idx", "latitude", "timestamp", "meter_reading", "meter_increment"]): None})
        made.append(row)
    made.append(made[0] | {"longitude": float("nan")})
    rng.shuffle(made)
    return made


@pytest.fixture(scope="module")
def points(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in RIDE_POINT.fields) for r in rows], RIDE_POINT)


def by_ride(rows: list[dict], *needed: str) -> dict[str, list[dict]]:
    rides = defaultdict(list)
    for row in rows:
        if all(row[c] is not None and row[c] == row[c] for c in ("ride_id", *needed)):
            rides[row["ride_id"]].append(row)
    return rides


def in_order(rows: list[dict]) -> list[dict]:
    def last_if_missing(v):
        return (v is None, v is not None and v != v, v if v is not None and v == v else 0)
    return sorted(rows, key=lambda r: [last_if_missing(r[c]) for c in ("timestamp", "point_idx", "latitude", "longitude")])


@pytest.mark.parametrize("bucket_us", [100_000, 10_000_000, 3_600_000_000])
def test_speeds_do_not_depend_on_buckets(points, rows, bucket_us):
    km = seconds = 0.0
    rides = by_ride(rows, "timestamp", "latitude", "longitude")
    for ride in rides.values():
        ride = in_order(ride)
        for a, b in zip(ride, ride[1:]):
            time = (b["timestamp"] - a["timestamp"]).total_seconds()
            if 0 < time <= 45:
                la, lo, lb, ln = (math.radians(r[c]) for r in (a, b) for c in ("latitude", "longitude"))
                # on legs this short the surface is flat
                km += 6371.0088 * math.hypot(lb - la, (ln - lo) * math.cos((la + lb) / 2))
                seconds += time
    found = traffic.traffic_speed_map(points, bucket_us=bucket_us).collect()
    assert sum(r.seconds for r in found) == pytest.approx(seconds, rel=1e-9)
    assert sum(r.speed_kmh * r.seconds / 3600 for r in found) == pytest.approx(km, rel=1e-3)


def test_flows_go_from_first_pickup_to_last_dropoff(points, rows):
    times = []
    for ride in by_ride(rows, "timestamp").values():
        ride = in_order(ride)
        first = next((r for r in ride if r["ride_status"] == "pickup"), None)
        last = next((r for r in reversed(ride) if r["ride_status"] == "dropoff"), None)
        if first and last and last["timestamp"] >= first["timestamp"]:
            if all(r[c] is not None and r[c] == r[c] for r in (first, last) for c in ("latitude", "longitude")):
                times.append((last["timestamp"] - first["timestamp"]).total_seconds())
    found = traffic.pickup_dropoff_flows(points).collect()
    assert sum(r.rides for r in found) == len(times) > 20
    assert sum(r.rides * r.mean_duration_s for r in found) == pytest.approx(sum(times))


@pytest.mark.parametrize("block", [7, 1_000_000])
def test_missing_numbers_do_not_depend_on_blocks(points, rows, block):
    expected = set()
    for ride_id, ride in by_ride(rows, "point_idx").items():
        times = defaultdict(list)
        for row in ride:
            times[row["point_idx"]] += [row["timestamp"]] if row["timestamp"] else []
        numbers = sorted(times)
        expected |= {(ride_id, a + 1, b - 1, b - a - 1, max(times[a], default=None), min(times[b], default=None))
                     for a, b in zip(numbers, numbers[1:]) if b - a > 1}
    found = losses.missing_points(points, block).collect()
    utc = [tuple(v.astimezone(timezone.utc) if isinstance(v, datetime) else v for v in r) for r in found]
    assert len(found) == len(expected) > 500 and set(utc) == expected


@pytest.mark.parametrize("bucket_us", [1_000_000, 3_600_000_000])
def test_meter_totals_do_not_depend_on_buckets(points, rows, bucket_us):
    expected = {}
    for ride_id, ride in by_ride(rows, "timestamp").items():
        read = [r for r in ride if r["meter_reading"] is not None]
        first, last = (f(r["timestamp"] for r in read) for f in (min, max))
        if first < last:
            meter = [max(r["meter_reading"] for r in read if r["timestamp"] == t) for t in (first, last)]
            dollars = [r["meter_increment"] for r in ride if first < r["timestamp"] <= last and r["meter_increment"] is not None]
            expected[ride_id] = (meter[1] - meter[0], sum(dollars) if dollars else None)
    found = losses.meter_reconciliation(points, bucket_us).collect()
    assert {r.ride_id: (r.metered_dollars, r.summed_dollars) for r in found} == expected
