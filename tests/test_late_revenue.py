"""The batch account of late revenue against the live job, fed trigger by trigger."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from ridewire.operators import revenue
from ridewire.plans import batch, live
from ridewire.schemas import MESSAGE
from ridewire.sources.tables import read_table
from tests.frames import assert_same_rows

TRIGGERS = 8


def test_live_side_equals_a_replay(spark, sf001):
    columns = [f.name for f in MESSAGE.fields]
    merged = F.floor(F.col("batch_id") / (24 / TRIGGERS)).alias("batch_id")  # fewer, longer triggers
    messages = read_table(spark, sf001, "topic_batches").where("topic = 'test'").select(merged, *columns).persist()
    capture, run_dir = tempfile.mkdtemp(prefix="capture-"), tempfile.mkdtemp(prefix="replay-")
    query, ledger, rows = live.start_revenue_update_changelog(
        spark, live.TopicInput(files=capture), run_dir, trigger={"processingTime": "0 seconds"})
    try:
        for trigger in range(TRIGGERS):
            folder = tempfile.mkdtemp(prefix="trigger-")
            messages.where(F.col("batch_id") == trigger).select(*columns).coalesce(1).write.mode("overwrite").parquet(folder)
            (part,) = [f for f in os.listdir(folder) if f.startswith("part-")]
            os.rename(os.path.join(folder, part), os.path.join(capture, f"{trigger}.parquet"))
            query.processAllAvailable()
    finally:
        query.stop()
    published = live._ledger_view(spark, ledger, rows, ["window_start"])
    live_side = published.select("window_start", F.col("revenue").alias("live_revenue"), F.col("points").alias("live_points"))

    rides = batch.ingest.permissive_ride_records(messages, keep=("batch_id",))
    full = revenue.event_time_revenue(rides)
    expected = full.join(live_side, "window_start", "left").fillna(0, "live_points").where("points > live_points")
    found = revenue.late_revenue_correction(rides)
    assert found.count() > 10
    assert_same_rows(found.toPandas(), expected.select(*found.columns).toPandas())
    messages.unpersist()


def test_windows_short_of_late_points(spark):
    """Made-up points: (trigger, second, dollars)."""
    points = [(0, 5.0, 1.0), (0, 15.0, 2.0), (1, 150.0, 4.0), (2, 151.0, 8.0), (3, 55.0, 16.0), (3, 5.0, None), (3, -500.0, None)]
    rides = spark.createDataFrame(points, "batch_id long, second double, meter_increment double")
    rides = rides.withColumn("timestamp", F.timestamp_micros((F.col("second") * 1e6).cast("long")))
    found = {r.ws: tuple(r)[1:] for r in revenue.late_revenue_correction(rides).select(
        F.unix_seconds("window_start").alias("ws"), "live_revenue", "live_points", "revenue", "points").collect()}
    # the watermark stands at 91 s: all windows that end by then are closed to the late points
    early = {ws: (None, 0, None, 1) for ws in range(-550, -499, 10)}
    late = {-50: (1.0, 1, 1.0, 2), **{ws: (3.0, 2, 3.0, 3) for ws in range(-40, 0, 10)}, 0: (3.0, 2, 19.0, 4),
            10: (2.0, 1, 18.0, 2), 20: (None, 0, 16.0, 1), 30: (None, 0, 16.0, 1)}
    assert found == early | late


def test_stored_triggers(spark, sf01):
    found = batch.late_revenue_correction(spark, sf01)
    assert found.columns == ["window_start", "window_end", "live_revenue", "live_points", "revenue", "points"]
    assert found.count() > 0
    assert batch.late_revenue_correction(spark, sf01.replace("sf0.01", "odd")).count() > 0
