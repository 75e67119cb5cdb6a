"""Metered revenue over sliding windows, and how late points arrive.

Sliding windows are built from panes: a window of length L sliding by S
(L a multiple of S) is the union of L/S consecutive panes.  Each point is
summed into exactly one pane, then the pane table, which is bounded by the
time span and not by the data, fans out to the L/S windows holding each
pane.  That replaces copying every input row into every window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewire.functions import timefn
from ridewire.operators.cells import SQL_STRICT_ROWS, strictly_readable

WINDOW_60S_US = 60_000_000
SLIDE_3S_US = 3_000_000
SLIDE_10S_US = 10_000_000
WATERMARK_60S_US = 60_000_000
MINUTE_US = 60_000_000


def _windowed_sum(
    rows: DataFrame, ts: str, value: str, length_us: int, slide_us: int
) -> DataFrame:
    """Per window holding a row: double sum of ``value`` (nulls ignored) and row count."""
    panes = rows.groupBy(timefn.bucket(timefn.micros(ts), slide_us).alias("pane")).agg(
        F.sum(F.col(value).cast("double")).alias("pane_sum"),
        F.count(F.lit(1)).alias("pane_rows"),
    )
    fanned = panes.select(
        F.explode(timefn.window_starts_of_pane(F.col("pane"), length_us, slide_us)).alias("ws"),
        "pane_sum",
        "pane_rows",
    )
    sums = fanned.groupBy("ws").agg(
        F.sum("pane_sum").alias("total"), F.sum("pane_rows").cast("bigint").alias("rows")
    )
    return sums.select(
        timefn.ts_from_micros(F.col("ws")).alias("window_start"),
        timefn.ts_from_micros(F.col("ws") + F.lit(length_us)).alias("window_end"),
        "total",
        "rows",
    )


def rolling_revenue(
    points: DataFrame,
    arrival: str = "arrival_ts",
    length_us: int = WINDOW_60S_US,
    slide_us: int = SLIDE_3S_US,
) -> DataFrame:
    """Metered dollars over the last 60 s of arrivals, every 3 s.

    Counts the points a strict reading accepts; each falls in 20 windows.
    Sums accumulate in double; negative increments count as they are.
    """
    rows = points.where(strictly_readable(points))
    sums = _windowed_sum(rows, arrival, "meter_increment", length_us, slide_us)
    return sums.select("window_start", "window_end", F.col("total").alias("dollar_per_minute"))


def event_time_revenue(
    points: DataFrame, length_us: int = WINDOW_60S_US, slide_us: int = SLIDE_10S_US
) -> DataFrame:
    """Metered dollars and points per 60 s event-time window sliding by 10 s.

    Every row with a timestamp counts (six windows each); the sum ignores
    null increments, is null when all are null, and NaN propagates.
    """
    rows = points.where(F.col("timestamp").isNotNull())
    sums = _windowed_sum(rows, "timestamp", "meter_increment", length_us, slide_us)
    return sums.select(
        "window_start", "window_end", F.col("total").alias("revenue"), F.col("rows").alias("points")
    )


def late_revenue_correction(
    rides: DataFrame, watermark_us: int = WATERMARK_60S_US, length_us: int = WINDOW_60S_US, slide_us: int = SLIDE_10S_US
) -> DataFrame:
    """Revenue windows that late points left short, with the live and the full totals.

    ``rides`` holds points with the ``batch_id`` of the trigger that read them.
    A trigger meets the watermark that all earlier triggers have left: their
    latest event time, in whole milliseconds, less the delay.  Its points are
    lost to windows that end at or before it.  (While a live query waits for
    data it closes windows up to that watermark, so a trigger never meets an
    older one.)

    Each trigger's points are summed into panes first.  The running maximum
    over the triggers then sees one row per trigger and pane, not the points.
    """
    us = timefn.micros("timestamp")
    panes = rides.where(F.col("timestamp").isNotNull()).groupBy("batch_id", timefn.bucket(us, slide_us).alias("pane")).agg(
        F.sum(F.col("meter_increment").cast("double")).alias("dollars"), F.count("*").alias("n"), F.max(us).alias("latest"))
    earlier = F.max("latest").over(Window.orderBy("batch_id").rangeBetween(Window.unboundedPreceding, -1))
    panes = panes.withColumn("watermark", timefn.millis_floor(earlier) * 1000 - watermark_us)
    starts = timefn.window_starts_of_pane(F.col("pane"), length_us, slide_us)
    windows = panes.select("dollars", "n", "watermark", F.explode(starts).alias("ws"))
    counted = F.col("watermark").isNull() | (F.col("ws") + length_us > F.col("watermark"))
    totals = windows.groupBy("ws").agg(
        F.sum(F.when(counted, F.col("dollars"))).alias("live_revenue"),
        F.sum(F.when(counted, F.col("n")).otherwise(0)).alias("live_points"),
        F.sum("dollars").alias("revenue"), F.sum("n").alias("points"))
    return totals.where(F.col("points") > F.col("live_points")).select(
        timefn.ts_from_micros(F.col("ws")).alias("window_start"),
        timefn.ts_from_micros(F.col("ws") + length_us).alias("window_end"),
        "live_revenue", "live_points", "revenue", "points")


def _latest_before(rows: DataFrame, block_us: int) -> DataFrame:
    """Per arrival time ``arr_us``: the latest event time of all strictly earlier arrivals.

    Arrival times are reduced to one row each first, however many points share
    one.  The running maximum is taken within short blocks of arrival time, and
    one row per block carries it from block to block.
    """
    arrivals = rows.groupBy("arr_us").agg(F.max("ts_us").alias("latest"))
    arrivals = arrivals.withColumn("block", timefn.bucket(F.col("arr_us"), block_us))
    before = Window.partitionBy("block").orderBy("arr_us").rowsBetween(Window.unboundedPreceding, -1)
    within = arrivals.withColumn("within", F.max("latest").over(before))
    blocks = rows.groupBy(timefn.bucket(F.col("arr_us"), block_us).alias("block")).agg(F.max("ts_us").alias("latest"))
    carried = F.max("latest").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    carry = blocks.select("block", carried.alias("carry"))
    return within.join(carry, "block").select("arr_us", F.greatest("within", "carry").alias("latest"))


def late_points_report(
    points: DataFrame,
    watermark_us: int = WATERMARK_60S_US,
    length_us: int = WINDOW_60S_US,
    slide_us: int = SLIDE_10S_US,
    block_us: int = SLIDE_10S_US,
) -> DataFrame:
    """Points that reach the stream too late for some of their revenue windows.

    Rows are taken in arrival order.  The watermark a row meets is the
    largest event time among rows that arrived strictly earlier, minus the
    delay.  A window is closed to the row when it ends at or before that
    watermark; a row with all of its windows closed is lost entirely.
    ``block_us`` is the arrival time that one step of the running maximum
    covers; it does not change the result.
    """
    n_windows = timefn.panes_per_window(length_us, slide_us)
    rows = points.where(F.col("timestamp").isNotNull()).select(
        "ride_id",
        "point_idx",
        "timestamp",
        "arrival_ts",
        timefn.micros("timestamp").alias("ts_us"),
        timefn.micros("arrival_ts").alias("arr_us"),
    )
    met = rows.join(_latest_before(rows, block_us), "arr_us").withColumn("wm_us", F.col("latest") - F.lit(watermark_us))
    pane = timefn.bucket(F.col("ts_us"), slide_us)
    last_closed_start = timefn.bucket(F.col("wm_us") - F.lit(length_us), slide_us)
    closed = F.least(
        F.greatest(last_closed_start - pane + F.lit(n_windows), F.lit(0)), F.lit(n_windows)
    )
    return (
        met.where(F.col("wm_us").isNotNull())
        .withColumn("closed_windows", closed.cast("int"))
        .where(F.col("closed_windows") > 0)
        .select(
            "ride_id",
            "point_idx",
            "timestamp",
            "arrival_ts",
            timefn.ts_from_micros(F.col("wm_us")).alias("watermark"),
            "closed_windows",
        )
    )


def arrival_delay_quantiles(
    points: DataFrame, width_us: int = MINUTE_US, accuracy: int = 10000
) -> DataFrame:
    """Per arrival minute: points, largest delay and approximate p50/p90/p99.

    Delay is arrival minus event time in seconds; negative delays stay.
    """
    rows = points.where(F.col("timestamp").isNotNull()).select(
        timefn.bucket(timefn.micros("arrival_ts"), width_us).alias("w"),
        ((timefn.micros("arrival_ts") - timefn.micros("timestamp")).cast("double") / 1e6).alias("d"),
    )
    agg = rows.groupBy("w").agg(
        F.count(F.lit(1)).alias("points"),
        F.max("d").alias("max_delay_s"),
        F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return agg.select(
        timefn.ts_from_micros(F.col("w") * F.lit(width_us)).alias("window_start"),
        "points",
        "max_delay_s",
        F.col("q")[0].alias("p50_delay_s"),
        F.col("q")[1].alias("p90_delay_s"),
        F.col("q")[2].alias("p99_delay_s"),
    )


def approx_rides_per_minute(points: DataFrame, width_us: int = MINUTE_US, rsd: float = 0.01) -> DataFrame:
    """Per event-time minute: points and an estimate of distinct rides."""
    rows = points.where(F.col("ride_id").isNotNull() & F.col("timestamp").isNotNull())
    agg = rows.groupBy(timefn.bucket(timefn.micros("timestamp"), width_us).alias("w")).agg(
        F.count(F.lit(1)).alias("points"),
        F.approx_count_distinct("ride_id", rsd).alias("rides_approx"),
    )
    return agg.select(
        timefn.ts_from_micros(F.col("w") * F.lit(width_us)).alias("window_start"),
        "points",
        "rides_approx",
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): every row copied into each window it belongs to.

ROLLING_REVENUE_SQL = f"""
WITH p AS (SELECT epoch_us(arrival_ts) AS us, meter_increment FROM ride_points WHERE {SQL_STRICT_ROWS}),
w AS (SELECT (us // 3000000 - k) * 3000000 AS ws, meter_increment FROM p, range(20) t(k))
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end,
       sum(CAST(meter_increment AS DOUBLE)) AS dollar_per_minute
FROM w GROUP BY ws
"""

EVENT_TIME_REVENUE_SQL = """
WITH p AS (SELECT epoch_us("timestamp") AS us, meter_increment FROM ride_points WHERE "timestamp" IS NOT NULL),
w AS (SELECT (us // 10000000 - k) * 10000000 AS ws, meter_increment FROM p, range(6) t(k))
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end,
       sum(CAST(meter_increment AS DOUBLE)) AS revenue, count(*) AS points
FROM w GROUP BY ws
"""

LATE_POINTS_REPORT_SQL = """
WITH p AS (
  SELECT ride_id, point_idx, "timestamp", arrival_ts, epoch_us("timestamp") AS us, epoch_us(arrival_ts) AS au
  FROM ride_points WHERE "timestamp" IS NOT NULL
),
m AS (SELECT au, max(us) AS mx FROM p GROUP BY au),
r AS (SELECT au, max(mx) OVER (ORDER BY au ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM m),
j AS (SELECT p.*, r.prior - 60000000 AS wm FROM p JOIN r USING (au) WHERE r.prior IS NOT NULL),
c AS (
  SELECT *, least(greatest((wm - 60000000) // 10000000 - us // 10000000 + 6, 0), 6) AS closed FROM j
)
SELECT ride_id, point_idx, "timestamp", arrival_ts, make_timestamp(wm) AS watermark,
       CAST(closed AS INTEGER) AS closed_windows
FROM c WHERE closed > 0
"""
