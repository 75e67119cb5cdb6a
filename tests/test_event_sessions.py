"""Sessions that expire by event time: against one batch job over what the triggers kept."""

from __future__ import annotations

import itertools
import tempfile

import pandas as pd
import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewire.operators import ingest, sessions
from ridewire.plans import batch, live
from ridewire.sources.tables import read_table
from ridewire.sources.topic import write_triggers
from ridewire.streaming import event_sessions
from tests.frames import assert_same_rows

GAP_US, DELAY_US = 45_000_000, 30_000_000


def expected_sessions(rides: DataFrame) -> pd.DataFrame:
    """Sessions of the points in front of their trigger's watermark, and whether the last watermark closed them."""
    latest = rides.groupBy("batch_id").agg(F.max(F.unix_micros("timestamp")).alias("latest"))
    before = F.max("latest").over(Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1))
    marks = latest.select("batch_id", (F.floor(before / 1000) * 1000 - DELAY_US).alias("mark"))
    kept = rides.join(marks, "batch_id").where(F.col("mark").isNull() | (F.unix_micros("timestamp") > F.col("mark")))
    last = latest.agg(F.floor(F.max("latest") / 1000) * 1000 - DELAY_US).first()[0]
    found = sessions.ride_sessions_by_gap(kept)
    return found.select(*sessions.SESSION_COLUMNS[:-1], (F.col("end_us") + GAP_US <= last).alias("expired")).toPandas()


def test_replay_of_stored_triggers(spark, sf001):
    expected = expected_sessions(batch.rides_by_trigger(spark, sf001))
    assert expected["expired"].nunique() == 2
    assert_same_rows(live.event_time_session_feed(spark, sf001).toPandas(), expected)


def message(trigger: int, offset: int, ride: str | None, second: float, status: str = "enroute") -> tuple:
    time = pd.Timestamp("2026-05-04T06:00:00Z") + pd.Timedelta(seconds=second)
    value = {"ride_id": ride, "point_idx": offset, "latitude": 40.5, "longitude": -73.0 - offset / 8, "timestamp": time.isoformat(), "ride_status": status}
    return trigger, pd.Series(value).to_json().encode(), "test", 0, offset


@pytest.fixture(scope="module")
def messages(spark):
    """Made-up points: gaps closed and starts moved by late points, a ride that reopens, and a clock moved by a point without a ride."""
    points = [
        (0, "a", 100), (0, "a", 160), (0, "b", 158, "pickup"), (0, "c", 130),
        (1, "a", 140), (1, "b", 135), (1, "b", 140, "pickup"), (1, "c", 175.001),
        (2, None, 400), (2, "d", 160), (2, "d", 145.001), (2, "d", 145.002),
        (3, "a", 369), (3, "a", 370.001), (3, "d", 420), (3, "b", 371),
    ]
    rows = [message(p[0], i, *p[1:]) for i, p in enumerate(points)]
    frame = spark.createDataFrame(rows, "batch_id long, value binary, topic string, partition int, offset long")
    return frame.select("*", F.lit(None).cast("binary").alias("key"), F.current_timestamp().alias("timestamp"), F.lit(1).alias("timestampType"))


def test_late_points_and_restart(spark, messages):
    expected = expected_sessions(ingest.permissive_ride_records(messages, keep=("batch_id",)))
    run_dir = tempfile.mkdtemp(prefix="sessions-")
    source = live.TopicInput(files=f"{run_dir}/triggers", max_per_trigger=1)
    for triggers in ((0, 1), (2, 3)):  # stopped and started again in between
        write_triggers(messages.where(F.col("batch_id").isin(*triggers)), f"{run_dir}/triggers")
        query, ledger, rows = live.start_event_time_session_feed(spark, source, run_dir)
        query.awaitTermination()
    changelog = ledger.read(spark)
    assert_same_rows(event_sessions.current_sessions(changelog).toPandas(), expected)
    ended = changelog.where("expired").groupBy("sessionId", "startTimestamp").count()
    assert {r["count"] for r in ended.collect()} == {1} and changelog.where("withdrawn").count() >= 2


def test_spans_join_in_any_order():
    spans = [(0, 5, 1), (50, 50, 0), (96, 99, 1), (30, 31, 2)]
    for order in itertools.permutations(spans):
        assert event_sessions.join_sessions(list(order), 45) == [(0, 50, 0), (96, 99, 1)]


def test_several_tasks_read_a_large_trigger(spark):
    # made-up payloads that hardly compress
    payload = F.concat(*(F.sha2(F.concat_ws("-", "id", F.lit(i)), 256) for i in range(10)))
    messages = spark.range(40_000).select(
        (F.col("id") % 10 == 0).cast("int").alias("batch_id"), F.lit(None).cast("binary").alias("key"), payload.cast("binary").alias("value"),
        F.lit("test").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(1).alias("timestampType"))
    folder = f"{tempfile.mkdtemp(prefix='triggers-')}/triggers"
    write_triggers(messages, folder)
    read = spark.read.parquet(folder).select(F.input_file_name().alias("file"), F.spark_partition_id().alias("task"))
    stored = read.groupBy("file").agg(F.count("*").alias("n"), F.countDistinct("task").alias("tasks"))
    small, large = stored.orderBy("n").collect()
    assert (small.n, large.n) == (4_000, 36_000) and large.tasks > 1
