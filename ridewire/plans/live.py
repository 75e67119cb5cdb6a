"""Streaming jobs: live feeds, ride sessions, landing and merged tables.

Each ``start_*`` function wires a job for production: it reads the ride
topic from a broker (``bootstrap_servers``) or from captured message files,
keeps its position and state in a checkpoint under ``run_dir``, writes
every micro-batch to its sinks, and returns the running query.  Restarted
with the same ``run_dir`` it resumes where it stopped.  Sinks that are keyed by
micro-batch lie inside the checkpoint folder: a new checkpoint counts its
batches from 0 again, so it starts with empty sinks too.

The functions named after a job take ``(spark, tables_folder)``: they
replay the stored ``topic_messages`` table through the same streaming job
until it has drained (``availableNow``), then return what the job's sink
holds, reduced to its current view where the sink is an update changelog.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ridewire.functions import payload
from ridewire.operators import ingest, snapshots
from ridewire.schemas import MESSAGE, LANDED_SESSION_UPDATE, RIDE_POINT
from ridewire.session import apply_job_conf, ensure_folder, new_run_dir
from ridewire.sources.sinks import BatchLedger, JsonLinesSink, TopicPublisher, latest_per_key
from ridewire.sources.tables import read_table, table_path
from ridewire.sources.topic import RIDE_TOPIC, topic_stream, write_triggers
from ridewire.streaming import event_sessions, feeds, ride_sessions
from ridewire.streaming.landing import LandingTable, VersionedTable

DRAIN = {"availableNow": True}
LIVE = {"processingTime": "1 second"}


@dataclass
class TopicInput:
    """Where the ride topic comes from: a broker, or captured message files."""

    topic: str = RIDE_TOPIC
    bootstrap_servers: str | None = None
    files: str | None = None
    max_per_trigger: int | None = None
    group_id: str | None = None
    starting_offsets: str = "earliest"

    def stream(self, spark: SparkSession) -> DataFrame:
        apply_job_conf(spark)
        return topic_stream(
            spark, self.topic, self.bootstrap_servers, self.files, self.starting_offsets, self.group_id,
            max_per_trigger=self.max_per_trigger,
        )


def _stored_topic(base: str) -> TopicInput:
    """The stored topic table as a replay."""
    return TopicInput(files=table_path(base, "topic_messages"))


def _read_or_empty(spark: SparkSession, reader, schema) -> DataFrame:
    try:
        return reader()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


def _or_empty(rows: DataFrame | None, spark: SparkSession, schema: T.StructType) -> DataFrame:
    """The columns of ``schema`` from ``rows``, or no rows."""
    return spark.createDataFrame([], schema) if rows is None else rows.select(*schema.names)


def _ledger_view(spark: SparkSession, ledger: BatchLedger, rows: DataFrame, keys: list[str] | None) -> DataFrame:
    schema = T.StructType(rows.schema.fields + [T.StructField("batch_id", T.LongType())])
    changelog = _read_or_empty(spark, lambda: ledger.read(spark), schema)
    if keys is None:
        return changelog
    return latest_per_key(changelog, keys)


# Heatmap ---------------------------------------------------------------------

def start_cell_heatmap_feed(
    spark: SparkSession, source: TopicInput, run_dir: str, out_topic: str = "taxi-data",
    window: str = "1 second", trigger: dict | None = None, clock: str = "message",
    also: Callable[[DataFrame, int], None] | None = None,
) -> tuple[StreamingQuery, BatchLedger, DataFrame]:
    """Valid points per 0.005-degree cell per arrival second, published as JSON (and given to ``also``)."""
    valid = feeds.strict_rides_with_arrival(source.stream(spark), clock)
    rows = feeds.cell_heatmap_stream(valid, window)
    checkpoint = f"{run_dir}/checkpoint"
    ledger = BatchLedger(f"{checkpoint}/changelog")
    publisher = TopicPublisher(out_topic, source.bootstrap_servers, f"{run_dir}/topics")
    output = feeds.FeedOutput(ledger, [publisher.publish, *([also] if also else [])])
    totals = feeds.heatmap_totals(f"{checkpoint}/totals", output, window)
    query = feeds.start_feed(valid, None, checkpoint, totals, "append", trigger)
    return query, ledger, rows


def cell_heatmap_feed(spark: SparkSession, base: str) -> DataFrame:
    query, ledger, rows = start_cell_heatmap_feed(
        spark, _stored_topic(base), new_run_dir(spark, "cell_heatmap_feed"), trigger=DRAIN
    )
    query.awaitTermination()
    return _ledger_view(spark, ledger, rows, ["window_start", "key"]).select(*rows.columns)


# Rolling revenue ---------------------------------------------------------------

def start_rolling_revenue_feed(
    spark: SparkSession, source: TopicInput, run_dir: str, out_topic: str = "taxi-dollar",
    length: str = "60 seconds", slide: str = "3 seconds", trigger: dict | None = None, clock: str = "message",
    also: Callable[[DataFrame, int], None] | None = None,
) -> tuple[StreamingQuery, BatchLedger, DataFrame]:
    """Metered dollars over the last 60 s of arrivals, every 3 s, published as JSON (and given to ``also``)."""
    valid = feeds.strict_rides_with_arrival(source.stream(spark), clock)
    rows = feeds.rolling_revenue_stream(valid, length, slide)
    checkpoint = f"{run_dir}/checkpoint"
    ledger = BatchLedger(f"{checkpoint}/changelog")
    publisher = TopicPublisher(out_topic, source.bootstrap_servers, f"{run_dir}/topics")
    output = feeds.FeedOutput(ledger, [publisher.publish, *([also] if also else [])])
    totals = feeds.revenue_totals(f"{checkpoint}/totals", output, length, slide)
    query = feeds.start_feed(valid, None, checkpoint, totals, "append", trigger)
    return query, ledger, rows


def rolling_revenue_feed(spark: SparkSession, base: str) -> DataFrame:
    query, ledger, rows = start_rolling_revenue_feed(
        spark, _stored_topic(base), new_run_dir(spark, "rolling_revenue_feed"), trigger=DRAIN
    )
    query.awaitTermination()
    return _ledger_view(spark, ledger, rows, ["window_start"]).select(*rows.columns)


# Record dump -------------------------------------------------------------------

def start_valid_record_dump(
    spark: SparkSession, source: TopicInput, run_dir: str, trigger: dict | None = None
) -> tuple[StreamingQuery, BatchLedger, DataFrame]:
    """Every strictly valid message, re-read permissively, as a JSON line."""
    rows = feeds.record_dump_stream(source.stream(spark))
    ledger = BatchLedger(f"{run_dir}/checkpoint/records_table")
    lines = JsonLinesSink(f"{run_dir}/checkpoint/records")
    query = feeds.start_feed(
        rows, None, f"{run_dir}/checkpoint", feeds.FeedOutput(ledger, [lines.write]), "append", trigger
    )
    return query, ledger, rows


def valid_record_dump(spark: SparkSession, base: str) -> DataFrame:
    query, ledger, rows = start_valid_record_dump(
        spark, _stored_topic(base), new_run_dir(spark, "valid_record_dump"), trigger=DRAIN
    )
    query.awaitTermination()
    return _ledger_view(spark, ledger, rows, None).select(*rows.columns)


# Event-time cell counts -------------------------------------------------------

def start_event_time_cell_counts_feed(
    spark: SparkSession, source: TopicInput, run_dir: str, out_topic: str = "taxi-cells",
    window: str = "1 second", watermark: str = "60 seconds", trigger: dict | None = None,
) -> tuple[StreamingQuery, BatchLedger, DataFrame]:
    """Points per cell per event-time second with 60 s lateness; changed counts published."""
    rows = feeds.event_time_cell_counts_stream(source.stream(spark), window, watermark)
    ledger = BatchLedger(f"{run_dir}/checkpoint/changelog")
    publisher = TopicPublisher(out_topic, source.bootstrap_servers, f"{run_dir}/topics")
    query = feeds.start_feed(
        rows, None, f"{run_dir}/checkpoint", feeds.FeedOutput(ledger, [publisher.publish]), "update", trigger
    )
    return query, ledger, rows


def event_time_cell_counts_feed(spark: SparkSession, base: str) -> DataFrame:
    query, ledger, rows = start_event_time_cell_counts_feed(
        spark, _stored_topic(base), new_run_dir(spark, "event_time_cell_counts_feed"), trigger=DRAIN
    )
    query.awaitTermination()
    return _ledger_view(spark, ledger, rows, ["window_start", "key"]).select(*rows.columns)


# Revenue changelog --------------------------------------------------------------

def start_revenue_update_changelog(
    spark: SparkSession, source: TopicInput, run_dir: str, length: str = "60 seconds",
    slide: str = "10 seconds", watermark: str = "60 seconds", trigger: dict | None = None,
) -> tuple[StreamingQuery, BatchLedger, DataFrame]:
    """Event-time revenue windows, emitting per trigger only the windows that changed."""
    rows = feeds.revenue_changelog_stream(source.stream(spark), length, slide, watermark)
    ledger = BatchLedger(f"{run_dir}/checkpoint/changelog")
    query = feeds.start_feed(rows, None, f"{run_dir}/checkpoint", feeds.FeedOutput(ledger, []), "update", trigger)
    return query, ledger, rows


def revenue_update_changelog(spark: SparkSession, base: str) -> DataFrame:
    """The changelog rows of a replay: one row per changed window per trigger."""
    query, ledger, rows = start_revenue_update_changelog(
        spark, _stored_topic(base), new_run_dir(spark, "revenue_update_changelog"), trigger=DRAIN
    )
    query.awaitTermination()
    return _ledger_view(spark, ledger, rows, None).select("batch_id", *rows.columns)


# Ride sessions --------------------------------------------------------------------

def start_ride_session_feed(
    spark: SparkSession, source: TopicInput, run_dir: str, timeout: str = "45 seconds",
    trigger: dict | None = None,
) -> tuple[StreamingQuery, BatchLedger, DataFrame]:
    """Per-ride session state with a processing-time timeout; snapshots in update mode."""
    rides = ingest.permissive_ride_records(source.stream(spark), topic=None)
    rows = ride_sessions.ride_session_updates(rides, timeout)
    ledger = BatchLedger(f"{run_dir}/checkpoint/snapshots")
    output = feeds.FeedOutput(ledger, [])
    if (trigger or DRAIN) != DRAIN:
        query = feeds.start_feed(rows, None, f"{run_dir}/checkpoint", output, "update", trigger)
        return query, ledger, rows
    # A drain run stops once the input is read.  Timeouts only fire in
    # batches without data, which would keep a drain run alive, so such
    # batches are off for this query (the setting is fixed at start).
    key = "spark.sql.streaming.noDataMicroBatches.enabled"
    before = spark.conf.get(key, "true")
    spark.conf.set(key, "false")
    try:
        query = feeds.start_feed(rows, None, f"{run_dir}/checkpoint", output, "update", DRAIN)
    finally:
        spark.conf.set(key, before)
    return query, ledger, rows


def ride_session_feed(spark: SparkSession, base: str) -> DataFrame:
    query, ledger, rows = start_ride_session_feed(
        spark, _stored_topic(base), new_run_dir(spark, "ride_session_feed"), trigger=DRAIN
    )
    query.awaitTermination()
    return _ledger_view(spark, ledger, rows, ["sessionId"]).select(*rows.columns)


# Ride sessions by event time ---------------------------------------------------------

def start_event_time_session_feed(
    spark: SparkSession, source: TopicInput, run_dir: str, timeout: str = "45 seconds", watermark: str = "30 seconds",
    trigger: dict | None = None,
) -> tuple[StreamingQuery, BatchLedger, DataFrame]:
    """Per-ride sessions that expire by event time; changed, expired and withdrawn ones in update mode."""
    rides = ingest.permissive_ride_records(source.stream(spark), topic=None)
    rows = event_sessions.event_time_session_updates(rides, timeout, watermark)
    ledger = BatchLedger(f"{run_dir}/checkpoint/snapshots")
    # Every trigger opens and commits the state of all partitions, however few
    # rows it brings, so there are no more of them than cores (the setting is
    # fixed at start, and a checkpoint keeps the number it began with).
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        query = feeds.start_feed(rows, None, f"{run_dir}/checkpoint", feeds.FeedOutput(ledger, []), "update", trigger)
    finally:
        spark.conf.set(key, before)
    return query, ledger, rows


def event_time_session_feed(spark: SparkSession, base: str) -> DataFrame:
    """Sessions after a replay of the recorded triggers, one micro-batch for each."""
    run_dir = new_run_dir(spark, "event_time_session_feed")
    write_triggers(ingest.of_topic(read_table(spark, base, "topic_batches")), f"{run_dir}/triggers")
    source = TopicInput(files=f"{run_dir}/triggers", max_per_trigger=1)
    query, ledger, rows = start_event_time_session_feed(spark, source, run_dir)
    query.awaitTermination()
    return event_sessions.current_sessions(_ledger_view(spark, ledger, rows, None))


# Fan-out: one read and one validation, three outputs ------------------------------

def start_telemetry_fanout(
    spark: SparkSession, source: TopicInput, run_dir: str, trigger: dict | None = None
) -> dict[str, tuple[StreamingQuery, BatchLedger, DataFrame]]:
    """Read and validate the topic once into a validated-records table, then
    drive the heatmap, rolling revenue and record dump from that table, each
    with its own checkpoint.

    With the default drain trigger the stages run one after another; with
    a live trigger all four run at once.
    """
    validated_dir = f"{run_dir}/checkpoint/validated"
    checked = ingest.with_validation(source.stream(spark)).where(F.col("reason").isNull())
    validated = checked.select(
        F.col("value_text"),
        F.col("timestamp").alias("arrival_ts"),
        *payload.strict_fields(F.col("v")),
    )
    validate = (
        validated.writeStream.format("parquet")
        .option("path", validated_dir)
        .option("checkpointLocation", f"{run_dir}/checkpoint/validate")
        .trigger(**(trigger or DRAIN))
        .start()
    )
    if (trigger or DRAIN) == DRAIN:
        validate.awaitTermination()
    ensure_folder(spark, validated_dir)
    shared = spark.readStream.schema(validated.schema).parquet(validated_dir)
    outputs: dict[str, tuple[StreamingQuery, BatchLedger, DataFrame]] = {"validate": (validate, None, validated)}

    heat_rows = feeds.cell_heatmap_stream(shared)
    heat_ledger = BatchLedger(f"{run_dir}/checkpoint/heatmap/changelog")
    heat_pub = TopicPublisher("taxi-data", source.bootstrap_servers, f"{run_dir}/topics")
    outputs["taxi-data"] = (
        feeds.start_feed(shared, None, f"{run_dir}/checkpoint/heatmap",
                         feeds.heatmap_totals(f"{run_dir}/checkpoint/heatmap/totals", feeds.FeedOutput(heat_ledger, [heat_pub.publish])),
                         "append", trigger),
        heat_ledger, heat_rows,
    )
    rev_rows = feeds.rolling_revenue_stream(shared)
    rev_ledger = BatchLedger(f"{run_dir}/checkpoint/revenue/changelog")
    rev_pub = TopicPublisher("taxi-dollar", source.bootstrap_servers, f"{run_dir}/topics")
    outputs["taxi-dollar"] = (
        feeds.start_feed(shared, None, f"{run_dir}/checkpoint/revenue",
                         feeds.revenue_totals(f"{run_dir}/checkpoint/revenue/totals", feeds.FeedOutput(rev_ledger, [rev_pub.publish])),
                         "append", trigger),
        rev_ledger, rev_rows,
    )
    rec_rows = ingest.record_lines(shared)
    rec_ledger = BatchLedger(f"{run_dir}/checkpoint/records/table")
    rec_lines = JsonLinesSink(f"{run_dir}/checkpoint/records/lines")
    outputs["records"] = (
        feeds.start_feed(rec_rows, None, f"{run_dir}/checkpoint/records",
                         feeds.FeedOutput(rec_ledger, [rec_lines.write]), "append", trigger),
        rec_ledger, rec_rows,
    )
    return outputs


def telemetry_fanout_app(spark: SparkSession, base: str) -> DataFrame:
    """Messages each output published over the stored topic: (sink, value)."""
    outputs = start_telemetry_fanout(spark, _stored_topic(base), new_run_dir(spark, "telemetry_fanout"), DRAIN)
    for query, _, _ in outputs.values():
        query.awaitTermination()
    keys = {"taxi-data": ["window_start", "key"], "taxi-dollar": ["window_start"], "records": None}
    parts = []
    for sink, key in keys.items():
        _, ledger, rows = outputs[sink]
        view = _ledger_view(spark, ledger, rows, key)
        parts.append(view.select(F.lit(sink).alias("sink"), "value"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# Quarantine ------------------------------------------------------------------------

def start_payload_quarantine(
    spark: SparkSession, source: TopicInput, run_dir: str, trigger: dict | None = None
) -> tuple[StreamingQuery, str]:
    """Append every message strict validation rejects, with the first check it
    failed, to a quarantine table (Parquet, partitioned by reason).

    The file sink commits each micro-batch once through its own log, so a
    restarted query neither loses nor repeats rejects.
    """
    table = f"{run_dir}/checkpoint/quarantine"
    rejects = ingest.payload_rejects(source.stream(spark), topic=None)
    query = (
        rejects.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", f"{run_dir}/checkpoint")
        .partitionBy("reason")
        .trigger(**(trigger or DRAIN))
        .start()
    )
    return query, table


def quarantined_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Rejects of the stored topic as the quarantine table holds them."""
    query, table = start_payload_quarantine(spark, _stored_topic(base), new_run_dir(spark, "quarantine"))
    query.awaitTermination()
    schema = "partition int, offset long, value_text string, reason string"
    return spark.read.schema(schema).parquet(table).select("partition", "offset", "value_text", "reason")


# Landing ---------------------------------------------------------------------------

def start_land_raw_messages(
    spark: SparkSession, source: TopicInput, run_dir: str, trigger: dict | None = None
) -> tuple[StreamingQuery, LandingTable]:
    """Land the raw topic, each (topic, partition, offset) exactly once."""
    table = LandingTable(f"{run_dir}/table", ["topic", "partition", "offset"])
    query = (
        source.stream(spark).writeStream.option("checkpointLocation", f"{run_dir}/checkpoint")
        .foreachBatch(lambda batch, batch_id: table.land(batch, batch_id))
        .trigger(**(trigger or DRAIN))
        .start()
    )
    return query, table


def land_raw_messages(spark: SparkSession, base: str) -> DataFrame:
    query, table = start_land_raw_messages(spark, _stored_topic(base), new_run_dir(spark, "land_raw_messages"))
    query.awaitTermination()
    return table.read(spark, ingest.MESSAGE_COLUMNS, MESSAGE)


def start_land_typed_points(
    spark: SparkSession, source: TopicInput, run_dir: str, trigger: dict | None = None
) -> tuple[StreamingQuery, LandingTable]:
    """Land the topic as typed, nullable ride points keyed by position."""
    table = LandingTable(f"{run_dir}/table", ["partition", "offset"])

    def typed(rows: DataFrame) -> DataFrame:
        return ingest.typed_points(rows, topic=None)

    query = (
        source.stream(spark).writeStream.option("checkpointLocation", f"{run_dir}/checkpoint")
        .foreachBatch(lambda batch, batch_id: table.land(batch, batch_id, typed))
        .trigger(**(trigger or DRAIN))
        .start()
    )
    return query, table


TYPED_POINT_COLUMNS = [
    "partition", "offset", "ride_id", "point_idx", "latitude", "longitude", "timestamp",
    "meter_reading", "meter_increment", "ride_status", "passenger_count", "arrival_ts",
]


def land_typed_points(spark: SparkSession, base: str) -> DataFrame:
    query, table = start_land_typed_points(spark, _stored_topic(base), new_run_dir(spark, "land_typed_points"))
    query.awaitTermination()
    empty = ingest.typed_points(spark.createDataFrame([], MESSAGE), topic=None)
    return table.read(spark, TYPED_POINT_COLUMNS, empty.schema)


# Merged tables ------------------------------------------------------------------------

POINT_KEY = ["ride_id", "point_idx"]
POINT_ORDER = ["arrival_ts", "timestamp", "latitude", "longitude", "meter_reading",
               "meter_increment", "ride_status", "passenger_count"]


def latest_point_per_key(points: DataFrame) -> DataFrame:
    """One row per (ride_id, point_idx): latest arrival, then latest time,
    then the greatest remaining columns (nulls lowest, NaN highest)."""
    keyed = points.where(F.col("ride_id").isNotNull() & F.col("point_idx").isNotNull())
    best = keyed.groupBy(*POINT_KEY).agg(F.max(F.struct(*POINT_ORDER)).alias("w"))
    return best.select(*POINT_KEY, *[F.col(f"w.{c}").alias(c) for c in POINT_ORDER]).select(
        *[f.name for f in RIDE_POINT.fields]
    )


def point_history(run_dir: str) -> VersionedTable:
    return VersionedTable(f"{run_dir}/history", POINT_KEY, latest_point_per_key)


def upsert_ride_points(spark: SparkSession, base: str) -> DataFrame:
    """Merge the stored points into a fresh history table and return it."""
    history = point_history(new_run_dir(spark, "upsert_ride_points"))
    history.merge(read_table(spark, base, "ride_points"))
    return _or_empty(history.read(spark), spark, RIDE_POINT)


def start_current_session_view(
    spark: SparkSession, snapshots_files: str, run_dir: str, trigger: dict | None = None
) -> tuple[StreamingQuery, VersionedTable]:
    """Maintain the current session view, upserted by sessionId as snapshots land."""
    view = VersionedTable(f"{run_dir}/view", ["sessionId"], snapshots.current_session_view)
    landed = _snapshot_stream(spark, snapshots_files)
    query = (
        landed.writeStream.option("checkpointLocation", f"{run_dir}/checkpoint")
        .foreachBatch(lambda batch, batch_id: view.merge(batch))
        .trigger(**(trigger or DRAIN))
        .start()
    )
    return query, view


def _snapshot_stream(spark: SparkSession, path: str) -> DataFrame:
    reader = spark.readStream.schema(LANDED_SESSION_UPDATE)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(local))
    return reader.parquet(path)


def live_busiest_pickups(spark: SparkSession, base: str) -> DataFrame:
    """Open sessions per pickup cell, from the current view that the snapshot
    sink's files maintain incrementally."""
    return snapshots.live_busiest_pickups(current_session_view(spark, base))


def current_session_view(spark: SparkSession, base: str) -> DataFrame:
    query, view = start_current_session_view(
        spark, table_path(base, "session_updates"), new_run_dir(spark, "current_session_view")
    )
    query.awaitTermination()
    return _or_empty(view.read(spark), spark, LANDED_SESSION_UPDATE)
