"""Properties of the physical plans that matter at scale.

Filters and column choices reach the Parquet scan, per-ride aggregates
combine on the map side before any shuffle, no job sorts or windows all
rows in one task, and no job forms a cartesian product.
"""

from __future__ import annotations

import pytest

from ridewire.plans import batch


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scan_line(plan: str, table: str) -> str:
    lines = [line for line in plan.splitlines() if "FileScan parquet" in line and table in line]
    assert lines, plan
    return lines[0]


POINT_JOBS = [
    "point_cells", "cell_counts", "cell_distinct_rides", "event_time_heatmap", "approx_rides_per_cell",
    "ride_span", "pickup_location", "start_location", "ride_sessions_by_gap", "busiest_pickups",
    "active_pickup_heatmap", "active_rides_per_minute", "session_duration_quantiles", "ride_summary",
    "session_replay_by_arrival", "rolling_revenue", "event_time_revenue", "late_points_report",
    "arrival_delay_quantiles", "approx_rides_per_minute", "stuck_devices", "ride_gap_profile",
]


@pytest.mark.parametrize("name", POINT_JOBS)
def test_point_jobs_push_filters_and_prune_columns(spark, sf001, name):
    plan = _plan(getattr(batch, name)(spark, sf001))
    scan = _scan_line(plan, "ride_points")
    assert "PushedFilters: [" in scan and "PushedFilters: []" not in scan or name == "ride_summary", scan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if name not in ("ride_summary",):
        read = scan[scan.index("ReadSchema"):]
        assert "passenger_count" not in read and "meter_reading" not in read, read


@pytest.mark.parametrize(
    "name", ["ride_span", "pickup_location", "start_location", "ride_sessions_by_gap", "session_replay_by_arrival",
             "ride_summary", "stuck_devices", "ride_gap_profile"],
)
def test_per_ride_work_combines_before_the_first_shuffle(spark, sf001, name):
    plan = _plan(getattr(batch, name)(spark, sf001))
    lines = plan.splitlines()
    first_exchange = max(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    below = "\n".join(lines[first_exchange:])
    assert "Aggregate" in below, below


def _single_partition_inputs_are_aggregated(plan: str) -> None:
    """Every exchange into one partition carries an aggregate's output (one row
    per window, cell, block or the ten survivors), never raw rows."""
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1]
            assert "Aggregate" in child or "TakeOrdered" in child, (line, child)


@pytest.mark.parametrize("name", POINT_JOBS + ["top_pickup_cells", "consumer_lag"])
def test_no_task_receives_all_rows(spark, sf001, name):
    _single_partition_inputs_are_aggregated(_plan(getattr(batch, name)(spark, sf001)))


@pytest.mark.parametrize(
    "name", ["strict_ride_records", "payload_rejects", "parse_json_dynamic", "reserialize_json", "reject_rate_per_minute"],
)
def test_payload_jobs_parse_each_message_once(spark, sf001, name):
    plan = _plan(getattr(batch, name)(spark, sf001))
    assert plan.count("parseJson") == 1, plan
    below = plan[plan.index("parseJson"):]
    assert "Exchange" not in below, below
