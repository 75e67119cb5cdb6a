"""Streaming jobs: stream equals batch, and a stopped job resumes without loss
or double counting."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from functools import partial

import pandas as pd

from pyspark.sql import Window
from pyspark.sql import functions as F

from ridewire.operators import ingest, sessions
from ridewire.plans import batch, cli, live
from ridewire.plans.batch import _messages
from ridewire.schemas import MESSAGE
from ridewire.sources.sinks import BatchLedger, latest_per_key
from ridewire.streaming import feeds
from tests.frames import assert_same_rows


def _split_topic(spark, base: str, parts: int) -> list[str]:
    """Write the stored topic as ``parts`` folders in arrival order, to feed a
    stream one folder at a time (a small test table, ordered in one task)."""
    root = tempfile.mkdtemp(prefix="topic-")
    order = Window.orderBy("timestamp", "partition", "offset")
    ordered = _messages(spark, base).withColumn("part", F.ntile(parts).over(order))
    folders = []
    for p in range(1, parts + 1):
        folder = os.path.join(root, f"part{p}")
        ordered.where(F.col("part") == p).drop("part").coalesce(1).write.parquet(folder)
        folders.append(folder)
    return folders


def test_heatmap_feed_equals_batch(spark, sf001):
    streamed = live.cell_heatmap_feed(spark, sf001).toPandas()
    static = feeds.cell_heatmap_stream(feeds.strict_rides_with_arrival(ingest.of_topic(_messages(spark, sf001))))
    expected = static.toPandas()
    assert_same_rows(streamed.drop(columns=["value"]), expected.drop(columns=["value"]))
    for v in streamed["value"].head(50):
        msg = json.loads(v)
        assert {"key", "latitude", "longitude", "ridesCount"} <= set(msg)


def test_ride_session_feed_equals_per_ride_fold(spark, sf001):
    got = live.ride_session_feed(spark, sf001).toPandas()
    rides = ingest.permissive_ride_records(_messages(spark, sf001))
    start = sessions.start_location(rides).withColumnRenamed("ride_id", "sessionId")
    span = sessions.ride_span(rides).withColumnRenamed("ride_id", "sessionId")
    expected = (
        start.join(span, "sessionId")
        .select(
            "sessionId",
            "latitude",
            "longitude",
            F.col("start_ms").alias("startTimestamp"),
            F.col("duration_ms").alias("durationMs"),
            F.lit(False).alias("expired"),
        )
        .toPandas()
    )
    assert_same_rows(got, expected)


def test_heatmap_feed_resumes_without_loss_or_doubles(spark, sf001):
    folders = _split_topic(spark, sf001, 3)
    run = tempfile.mkdtemp(prefix="run-")
    staging = os.path.join(run, "incoming")
    os.makedirs(staging)
    source = live.TopicInput(files=staging)
    for folder in folders:
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                os.link(os.path.join(folder, name), os.path.join(staging, os.path.basename(folder) + "-" + name))
        query, ledger, rows = live.start_cell_heatmap_feed(spark, source, run, trigger=live.DRAIN)
        query.awaitTermination()
    got = latest_per_key(ledger.read(spark), ["window_start", "key"]).select(*rows.columns).toPandas()
    static = feeds.cell_heatmap_stream(feeds.strict_rides_with_arrival(ingest.of_topic(_messages(spark, sf001))))
    assert_same_rows(got.drop(columns=["value"]), static.toPandas().drop(columns=["value"]))


def test_land_raw_messages_job(spark, sf001):
    landed = live.land_raw_messages(spark, sf001)
    msgs = ingest.of_topic(_messages(spark, sf001))
    assert landed.count() == msgs.select("topic", "partition", "offset").distinct().count()
    assert landed.select(*ingest.MESSAGE_COLUMNS).subtract(msgs.select(*ingest.MESSAGE_COLUMNS)).count() == 0


def test_current_session_view_stream_equals_batch(spark, sf001):
    got = live.current_session_view(spark, sf001).toPandas()
    expected = batch.current_session_view(spark, sf001).toPandas()
    assert_same_rows(got, expected)


def test_fanout_counts_match_each_job(spark, sf001):
    out = live.telemetry_fanout_app(spark, sf001).toPandas()
    counts = out.groupby("sink").size().to_dict()
    assert counts["records"] == live.valid_record_dump(spark, sf001).count()
    assert counts["taxi-data"] == live.cell_heatmap_feed(spark, sf001).count()
    assert counts["taxi-dollar"] == live.rolling_revenue_feed(spark, sf001).count()
    assert all(isinstance(json.loads(v), dict) for v in out["value"])


def test_command_line_drain_run_resumes(spark, sf001):
    run = tempfile.mkdtemp(prefix="run-cli-")
    args = ["heatmap", "--files", f"{sf001}/topic_messages.parquet", "--run-dir", run, "--drain"]
    cli.main(args)
    cli.main(args)
    changelog = latest_per_key(BatchLedger(f"{run}/checkpoint/changelog").read(spark), ["window_start", "key"])
    assert changelog.count() == live.cell_heatmap_feed(spark, sf001).count()
    assert os.path.isdir(os.path.join(run, "topics", "taxi-data"))


def test_quarantine_holds_exactly_the_rejects(spark, sf001):
    got = live.quarantined_payloads(spark, sf001).toPandas()
    expected = batch.payload_rejects(spark, sf001).toPandas()
    assert_same_rows(got, expected)


def _write_trigger_files(spark, folder: str, batches: list[list[dict]]) -> None:
    """One Parquet file per trigger of made-up ride point payloads (``sec``
    is seconds after 2024-01-01), with increasing modification times."""
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    offset = 0
    for i, points in enumerate(batches):
        rows = []
        for point in points:
            at = t0 + dt.timedelta(seconds=point["sec"])
            body = {k: v for k, v in point.items() if k != "sec"}
            body.update(ride_id="r1", timestamp=at.strftime("%Y-%m-%dT%H:%M:%SZ"))
            rows.append((b"r1", json.dumps(body).encode(), "test", 0, offset, at, 1))
            offset += 1
        part = os.path.join(folder, f"stage{i}")
        spark.createDataFrame(rows, MESSAGE).coalesce(1).write.parquet(part)
        (name,) = [n for n in os.listdir(part) if n.endswith(".parquet")]
        target = os.path.join(folder, f"batch{i}.parquet")
        os.link(os.path.join(part, name), target)
        os.utime(target, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


def test_revenue_changelog_drops_rows_behind_the_watermark(spark):
    folder = tempfile.mkdtemp(prefix="triggers-")
    amounts = [[(5, 1.0), (15, 2.0)], [(150, 4.0)], [(151, 8.0)], [(55, 16.0), (5, 32.0)]]
    batches = [[{"sec": t, "meter_increment": a} for t, a in b] for b in amounts]
    _write_trigger_files(spark, folder, batches)
    source = live.TopicInput(files=folder, max_per_trigger=1)
    query, ledger, rows = live.start_revenue_update_changelog(spark, source, tempfile.mkdtemp(prefix="run-"))
    query.awaitTermination()
    out = ledger.read(spark).toPandas()
    t0 = pd.Timestamp("2024-01-01")
    out["start"] = (out["window_start"] - t0).dt.total_seconds().astype(int)
    per_batch = [
        sorted(zip(g["start"], g["revenue"])) for _, g in out.groupby("batch_id") if len(g)
    ]
    assert per_batch == [
        [(-50, 1.0), (-40, 3.0), (-30, 3.0), (-20, 3.0), (-10, 3.0), (0, 3.0), (10, 2.0)],
        [(100, 4.0), (110, 4.0), (120, 4.0), (130, 4.0), (140, 4.0), (150, 4.0)],
        [(100, 12.0), (110, 12.0), (120, 12.0), (130, 12.0), (140, 12.0), (150, 12.0)],
        [(40, 16.0), (50, 16.0)],
    ]


def test_ride_session_feed_across_triggers(spark):
    folder = tempfile.mkdtemp(prefix="triggers-")

    def point(sec, status, place, idx):
        return {"sec": sec, "ride_status": status, "latitude": place, "longitude": -place, "point_idx": idx}

    _write_trigger_files(spark, folder, [
        [point(5, "enroute", 1.0, 1), point(10, "enroute", 2.0, 2)],
        [point(0, "pickup", 3.0, 3)],
        [point(40, "dropoff", 4.0, 4)],
        [point(41, "pickup", 5.0, 5), point(42, "pickup", 6.0, 6)],
    ])
    source = live.TopicInput(files=folder, max_per_trigger=1)
    query, ledger, _ = live.start_ride_session_feed(spark, source, tempfile.mkdtemp(prefix="run-"))
    query.awaitTermination()
    out = ledger.read(spark).toPandas().sort_values("batch_id")
    t0_ms = int(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)
    got = [(r.latitude, r.longitude, r.startTimestamp - t0_ms, r.durationMs, r.expired) for r in out.itertuples()]
    assert got == [
        (1.0, -1.0, 5000, 5000, False),
        (3.0, -3.0, 5000, 5000, False),
        (3.0, -3.0, 5000, 35000, False),
        (5.0, -5.0, 5000, 37000, False),
    ]


def _wait_for(predicate, seconds: float) -> bool:
    import time

    deadline = time.time() + seconds
    while time.time() < deadline:
        if predicate():
            return True
        time.sleep(0.5)
    return False


def test_live_session_expires_and_reopens(spark):
    folder = tempfile.mkdtemp(prefix="live-")
    staging = tempfile.mkdtemp(prefix="stage-")
    first = {"sec": 5, "ride_status": "pickup", "latitude": 1.0, "longitude": -1.0, "point_idx": 1}
    later = {"sec": 20, "ride_status": "enroute", "latitude": 2.0, "longitude": -2.0, "point_idx": 2}
    _write_trigger_files(spark, staging, [[first], [later]])
    source = live.TopicInput(files=folder)
    query, ledger, _ = live.start_ride_session_feed(
        spark, source, tempfile.mkdtemp(prefix="run-"), timeout="2 seconds",
        trigger={"processingTime": "500 milliseconds"},
    )

    def snapshots():
        try:
            return ledger.read(spark).toPandas().sort_values("batch_id")
        except Exception:
            return None

    try:
        os.link(os.path.join(staging, "batch0.parquet"), os.path.join(folder, "batch0.parquet"))
        assert _wait_for(lambda: (s := snapshots()) is not None and s["expired"].any(), 60)
        os.link(os.path.join(staging, "batch1.parquet"), os.path.join(folder, "batch1.parquet"))
        assert _wait_for(lambda: (s := snapshots()) is not None and len(s) >= 3, 60)
    finally:
        query.stop()
    out = snapshots()
    t0_ms = int(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)
    got = [(r.latitude, r.startTimestamp - t0_ms, r.durationMs, r.expired) for r in out.itertuples()][:3]
    assert got == [(1.0, 5000, 0, False), (1.0, 5000, 0, True), (2.0, 20000, 0, False)]


def test_session_state_survives_a_restart(spark):
    staging = tempfile.mkdtemp(prefix="stage-")
    folder = tempfile.mkdtemp(prefix="resume-")
    run = tempfile.mkdtemp(prefix="run-")

    def point(sec, status, place, idx):
        return {"sec": sec, "ride_status": status, "latitude": place, "longitude": -place, "point_idx": idx}

    _write_trigger_files(spark, staging, [
        [point(5, "enroute", 1.0, 1), point(10, "enroute", 2.0, 2)],
        [point(0, "pickup", 3.0, 3)],
        [point(40, "dropoff", 4.0, 4)],
        [point(41, "pickup", 5.0, 5), point(42, "pickup", 6.0, 6)],
    ])
    source = live.TopicInput(files=folder, max_per_trigger=1)
    for names in (["batch0.parquet", "batch1.parquet"], ["batch2.parquet", "batch3.parquet"]):
        for name in names:
            os.link(os.path.join(staging, name), os.path.join(folder, name))
        query, ledger, _ = live.start_ride_session_feed(spark, source, run)
        query.awaitTermination()
    out = ledger.read(spark).toPandas().sort_values("batch_id")
    t0_ms = int(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)
    got = [(r.latitude, r.startTimestamp - t0_ms, r.durationMs) for r in out.itertuples()]
    assert got == [(1.0, 5000, 5000), (3.0, 5000, 5000), (3.0, 5000, 35000), (5.0, 5000, 37000)]


def _topic_by_partition(spark, base: str, parts: int = 3) -> str:
    """The stored topic as files of different topic partitions, as read when partitions lag."""
    folder = tempfile.mkdtemp(prefix="lagging-")
    for p in range(parts):
        own = _messages(spark, base).where(F.col("partition") % parts == p)
        own.coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_arrival_feeds_count_partitions_that_lag_behind(spark, sf001):
    source = live.TopicInput(files=_topic_by_partition(spark, sf001), max_per_trigger=1)
    valid = feeds.strict_rides_with_arrival(ingest.of_topic(_messages(spark, sf001)))
    for start, static, keys in (
        (live.start_cell_heatmap_feed, feeds.cell_heatmap_stream(valid), ["window_start", "key"]),
        (live.start_rolling_revenue_feed, feeds.rolling_revenue_stream(valid), ["window_start"]),
    ):
        query, ledger, rows = start(spark, source, tempfile.mkdtemp(prefix="run-"), trigger=live.DRAIN)
        query.awaitTermination()
        got = latest_per_key(ledger.read(spark), keys).select(*rows.columns).drop("value").toPandas()
        assert_same_rows(got.round(6), static.drop("value").toPandas().round(6))


def _restart(start, folders: list[str], **options):
    """Run a job over the first folder, then over both in the same run folder with a new checkpoint."""
    run = tempfile.mkdtemp(prefix="run-")
    for files in (folders[0], os.path.dirname(folders[0]) + "/*"):
        started = start(live.TopicInput(files=files), run, **options)
        for query in [q for q, _, _ in started.values()] if isinstance(started, dict) else [started[0]]:
            query.awaitTermination()
        if files == folders[0]:
            os.rename(f"{run}/checkpoint", f"{run}/old-checkpoint")
    return started


def test_landing_part_of_a_topic_again_keeps_every_row(spark, sf001):
    whole, run = _topic_by_partition(spark, sf001, 1), tempfile.mkdtemp(prefix="run-")
    part = _split_topic(spark, sf001, 3)[1]
    for files in (whole, part):
        query, table = live.start_land_raw_messages(spark, live.TopicInput(files=files), run)
        query.awaitTermination()
        if files == whole:
            before = table.read(spark).count()
            os.rename(f"{run}/checkpoint", f"{run}/old-checkpoint")
    assert table.read(spark).count() == before


def test_a_new_checkpoint_starts_with_empty_sinks(spark, sf001):
    folders = _split_topic(spark, sf001, 2)

    def rows(ledger: BatchLedger, keys: list[str] | None = None) -> int:
        found = ledger.read(spark)
        return (latest_per_key(found, keys) if keys else found).count()

    _, dump, _ = _restart(partial(live.start_valid_record_dump, spark), folders)
    assert rows(dump) == live.valid_record_dump(spark, sf001).count()
    for start, job, keys in (
        (live.start_event_time_cell_counts_feed, live.event_time_cell_counts_feed, ["window_start", "key"]),
        (live.start_revenue_update_changelog, live.revenue_update_changelog, None),
        (live.start_ride_session_feed, live.ride_session_feed, ["sessionId"]),
    ):
        _, ledger, columns = _restart(partial(start, spark), folders)
        got = latest_per_key(ledger.read(spark), keys) if keys else ledger.read(spark)
        assert_same_rows(got.select(*columns.columns).toPandas(), job(spark, sf001).select(*columns.columns).toPandas())
    outputs = _restart(partial(live.start_telemetry_fanout, spark), folders)
    counts = {sink: rows(outputs[sink][1], keys) for sink, keys in (
        ("records", None), ("taxi-data", ["window_start", "key"]), ("taxi-dollar", ["window_start"]))}
    app = live.telemetry_fanout_app(spark, sf001).groupBy("sink").count().collect()
    assert counts == {r.sink: r["count"] for r in app}


def test_windows_whose_slide_does_not_divide_them(spark, sf001):
    source = live.TopicInput(files=_topic_by_partition(spark, sf001), max_per_trigger=1)
    query, ledger, rows = live.start_rolling_revenue_feed(
        spark, source, tempfile.mkdtemp(prefix="run-"), length="10 seconds", slide="3 seconds", trigger=live.DRAIN)
    query.awaitTermination()
    valid = feeds.strict_rides_with_arrival(ingest.of_topic(_messages(spark, sf001)))
    expected = feeds.rolling_revenue_stream(valid, "10 seconds", "3 seconds").drop("value").toPandas()
    got = latest_per_key(ledger.read(spark), ["window_start"]).select(*rows.columns).drop("value").toPandas()
    assert_same_rows(got.round(6), expected.round(6))


def test_console_shows_what_the_feed_publishes(spark, sf001, capsys):
    shown = []
    query, ledger, _ = live.start_cell_heatmap_feed(
        spark, live.TopicInput(files=_topic_by_partition(spark, sf001, 1)), tempfile.mkdtemp(prefix="run-"), trigger=live.DRAIN,
        also=lambda batch, batch_id: shown.append((batch_id, batch.count())))
    query.awaitTermination()
    assert shown == [(0, ledger.read(spark).count())]
    feeds.print_rows(ledger.read(spark).limit(2), 7)
    assert "Batch: 7" in capsys.readouterr().out


def test_jobs_over_an_empty_topic_give_no_rows(spark, sf001):
    base = tempfile.mkdtemp(prefix="empty-")
    _messages(spark, sf001).where("false").coalesce(1).write.parquet(f"{base}/topic_messages.parquet")
    for job in (live.quarantined_payloads, live.land_raw_messages, live.land_typed_points):
        assert job(spark, base).count() == 0


def test_windows_longer_than_an_hour_sum_all_batches(spark, tmp_path):
    from ridewire.streaming.feeds import ArrivalTotals

    found = {}
    totals = ArrivalTotals(str(tmp_path / "totals"), "total", lambda rows: rows, lambda rows: rows,
                           lambda rows, _: found.update({str(r.window_start): r.total for r in rows.collect()}), 10_800, 3600)
    for batch, (hour, total) in enumerate([("00", 1.0), ("02", 2.0)]):
        totals(spark.sql(f"select timestamp'2024-01-01 {hour}:00:00' window_start, timestamp'2024-01-01 {hour}:00:00' window_end, {total}D total"), batch)
    assert found["2024-01-01 00:00:00"] == 3.0
