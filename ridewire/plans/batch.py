"""Batch jobs over the stored tables in a folder.

Each function takes a session and the folder holding the tables
(``<base>/<table>.parquet``), reads what it needs and returns the job's
result as a DataFrame.  Most return it unexecuted; a few run small jobs
first: the consumer reports store and count their small side tables before
broadcasting them, and ``rows_to_json_lines`` writes its text folder.  Reads are plain
Parquet scans, so filters and column choices reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridewire.operators import cells, devices, drift, ingest, losses, offsets, revenue, sessions, snapshots, traffic
from ridewire.session import apply_job_conf, new_run_dir
from ridewire.sources.tables import read_table


def _points(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ride_points")


def _messages(spark: SparkSession, base: str) -> DataFrame:
    apply_job_conf(spark)
    return read_table(spark, base, "topic_messages")


def _updates(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "session_updates")


def _commits(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "offset_commits")


# Grid cells -----------------------------------------------------------------

def point_cells(spark: SparkSession, base: str) -> DataFrame:
    return cells.point_cells(_points(spark, base))


def cell_counts(spark: SparkSession, base: str) -> DataFrame:
    return cells.cell_counts(_points(spark, base))


def cell_distinct_rides(spark: SparkSession, base: str) -> DataFrame:
    return cells.cell_distinct_rides(_points(spark, base))


def event_time_heatmap(spark: SparkSession, base: str) -> DataFrame:
    return cells.event_time_heatmap(_points(spark, base))


def approx_rides_per_cell(spark: SparkSession, base: str) -> DataFrame:
    return cells.approx_rides_per_cell(_points(spark, base))


# Sessions -------------------------------------------------------------------

def ride_sessions_with_bounds(spark: SparkSession, base: str) -> DataFrame:
    return sessions.ride_sessions_by_gap(_points(spark, base))


def ride_sessions_by_gap(spark: SparkSession, base: str) -> DataFrame:
    return ride_sessions_with_bounds(spark, base).select(*sessions.SESSION_COLUMNS)


def busiest_pickups(spark: SparkSession, base: str) -> DataFrame:
    return sessions.busiest_pickups(ride_sessions_with_bounds(spark, base))


def top_pickup_cells(spark: SparkSession, base: str) -> DataFrame:
    return sessions.top_pickup_cells(busiest_pickups(spark, base))


def active_pickup_heatmap(spark: SparkSession, base: str) -> DataFrame:
    return sessions.active_pickup_heatmap(ride_sessions_with_bounds(spark, base))


def active_rides_per_minute(spark: SparkSession, base: str) -> DataFrame:
    return sessions.active_rides_per_minute(ride_sessions_with_bounds(spark, base))


def session_duration_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return sessions.session_duration_quantiles(ride_sessions_with_bounds(spark, base))


def ride_span(spark: SparkSession, base: str) -> DataFrame:
    return sessions.ride_span(_points(spark, base))


def pickup_location(spark: SparkSession, base: str) -> DataFrame:
    return sessions.pickup_location(_points(spark, base))


def start_location(spark: SparkSession, base: str) -> DataFrame:
    return sessions.start_location(_points(spark, base))


def ride_summary(spark: SparkSession, base: str) -> DataFrame:
    return sessions.ride_summary(_points(spark, base))


def ride_gap_profile(spark: SparkSession, base: str) -> DataFrame:
    return sessions.ride_gap_profile(_points(spark, base))


def session_replay_by_arrival(spark: SparkSession, base: str) -> DataFrame:
    return sessions.session_replay_by_arrival(_points(spark, base))


def revenue_by_pickup_cell(spark: SparkSession, base: str) -> DataFrame:
    return sessions.revenue_by_pickup_cell(_points(spark, base))


def pickup_dropoff_flows(spark: SparkSession, base: str) -> DataFrame:
    return traffic.pickup_dropoff_flows(_points(spark, base))


def traffic_speed_map(spark: SparkSession, base: str) -> DataFrame:
    return traffic.traffic_speed_map(_points(spark, base))


def missing_points(spark: SparkSession, base: str) -> DataFrame:
    return losses.missing_points(_points(spark, base))


def meter_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return losses.meter_reconciliation(_points(spark, base))


def stuck_devices(spark: SparkSession, base: str) -> DataFrame:
    return devices.stuck_devices(_points(spark, base))


# Revenue and lateness -------------------------------------------------------

def rolling_revenue(spark: SparkSession, base: str) -> DataFrame:
    return revenue.rolling_revenue(_points(spark, base))


def event_time_revenue(spark: SparkSession, base: str) -> DataFrame:
    return revenue.event_time_revenue(_points(spark, base))


def late_points_report(spark: SparkSession, base: str) -> DataFrame:
    return revenue.late_points_report(_points(spark, base))


def rides_by_trigger(spark: SparkSession, base: str) -> DataFrame:
    """Permissively read rides with the trigger of the live job that read their message."""
    apply_job_conf(spark)
    return ingest.permissive_ride_records(read_table(spark, base, "topic_batches"), keep=("batch_id",))


def late_revenue_correction(spark: SparkSession, base: str) -> DataFrame:
    return revenue.late_revenue_correction(rides_by_trigger(spark, base))


def arrival_delay_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return revenue.arrival_delay_quantiles(_points(spark, base))


def approx_rides_per_minute(spark: SparkSession, base: str) -> DataFrame:
    return revenue.approx_rides_per_minute(_points(spark, base))


def rows_to_json_lines(spark: SparkSession, base: str) -> DataFrame:
    """Write every stored point as a JSON line to a text folder; return the lines."""
    folder = new_run_dir(spark, "json_lines")
    ingest.rows_to_json_lines(_points(spark, base)).write.mode("overwrite").text(folder)
    return spark.read.text(folder)


# Session changelog ----------------------------------------------------------

def current_session_view(spark: SparkSession, base: str) -> DataFrame:
    return snapshots.current_session_view(_updates(spark, base))


def completed_sessions(spark: SparkSession, base: str) -> DataFrame:
    return snapshots.completed_sessions(_updates(spark, base))


def live_busiest_pickups(spark: SparkSession, base: str) -> DataFrame:
    return snapshots.live_busiest_pickups(current_session_view(spark, base))


# Consumer positions ---------------------------------------------------------

def consumer_resume_positions(spark: SparkSession, base: str) -> DataFrame:
    return offsets.consumer_resume_positions(_commits(spark, base))


def consumer_lag(spark: SparkSession, base: str) -> DataFrame:
    return offsets.consumer_lag(_commits(spark, base), _messages(spark, base))


def unread_messages(spark: SparkSession, base: str, group: str = "session-app") -> DataFrame:
    return offsets.unread_messages(_commits(spark, base), _messages(spark, base), group)


# Topic payloads -------------------------------------------------------------

def decode_payload(spark: SparkSession, base: str) -> DataFrame:
    return ingest.decode_payload(_messages(spark, base))


def drop_null_payloads(spark: SparkSession, base: str) -> DataFrame:
    return ingest.drop_null_payloads(_messages(spark, base))


def filter_wellformed_json(spark: SparkSession, base: str) -> DataFrame:
    return ingest.filter_wellformed_json(_messages(spark, base))


def parse_json_dynamic(spark: SparkSession, base: str) -> DataFrame:
    return ingest.parse_json_dynamic(_messages(spark, base))


def reserialize_json(spark: SparkSession, base: str) -> DataFrame:
    return ingest.reserialize_json(_messages(spark, base))


def strict_ride_records(spark: SparkSession, base: str) -> DataFrame:
    return ingest.strict_ride_records(_messages(spark, base))


def payload_rejects(spark: SparkSession, base: str) -> DataFrame:
    return ingest.payload_rejects(_messages(spark, base))


def permissive_ride_records(spark: SparkSession, base: str) -> DataFrame:
    return ingest.permissive_ride_records(_messages(spark, base))


def keyed_rides(spark: SparkSession, base: str) -> DataFrame:
    return ingest.keyed_rides(permissive_ride_records(spark, base))


def session_events(spark: SparkSession, base: str) -> DataFrame:
    return ingest.session_events(permissive_ride_records(spark, base))


def valid_record_dump(spark: SparkSession, base: str) -> DataFrame:
    return ingest.valid_record_dump(_messages(spark, base))


def reject_rate_per_minute(spark: SparkSession, base: str) -> DataFrame:
    return ingest.reject_rate_per_minute(_messages(spark, base))


def payload_schema_drift(spark: SparkSession, base: str) -> DataFrame:
    return drift.payload_schema_drift(_messages(spark, base))


def duplicate_deliveries(spark: SparkSession, base: str) -> DataFrame:
    return ingest.duplicate_deliveries(_messages(spark, base))


def typed_points(spark: SparkSession, base: str) -> DataFrame:
    return ingest.typed_points(_messages(spark, base))
