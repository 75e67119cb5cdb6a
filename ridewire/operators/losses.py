"""What is missing from stored rides: points, by their numbers, and dollars, by the meter.

As in the session jobs, no task orders a whole ride.  Numbers are compared
within blocks and times within buckets; only the edges of those meet per ride.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewire.functions import timefn
from ridewire.operators.sessions import timed_points

NUMBERS_PER_BLOCK = 1_000_000
BUCKET_US = 10_000_000


def missing_points(points: DataFrame, block: int = NUMBERS_PER_BLOCK) -> DataFrame:
    """Unbroken runs of missing numbers between the points that a ride has.

    ``seen_before`` is the latest time of the point before the run and
    ``seen_after`` the earliest of the one behind it.  Numbers before a ride's
    first point or after its last are not judged.
    """
    keyed = points.where(F.col("ride_id").isNotNull() & F.col("point_idx").isNotNull())
    numbers = keyed.groupBy("ride_id", timefn.floor_div(F.col("point_idx").cast("bigint"), block).alias("block"), "point_idx").agg(
        F.min("timestamp").alias("earliest"), F.max("timestamp").alias("latest"))
    own = F.struct(F.col("point_idx").cast("bigint").alias("n"), "latest")
    in_block = Window.partitionBy("ride_id", "block").orderBy("point_idx")
    seen = numbers.select("*", F.lag(own).over(in_block).alias("before"), F.lead("point_idx").over(in_block).isNull().alias("ends"))

    # a block's first and last points meet those of the ride's other blocks; gaps inside a block stay in it
    edge = F.col("before").isNull() | F.col("ends")
    left = seen.where(edge | (F.col("point_idx") - F.col("before.n") > 1)).withColumn("block", F.when(~edge, F.col("block")))
    across = F.lag(own).over(Window.partitionBy("ride_id", "block").orderBy("point_idx"))
    left = left.withColumn("before", F.coalesce("before", across)).where(F.col("point_idx") - F.col("before.n") > 1)
    return left.select(
        "ride_id",
        (F.col("before.n") + 1).cast("int").alias("first_missing"),
        (F.col("point_idx") - 1).alias("last_missing"),
        (F.col("point_idx") - F.col("before.n") - 1).alias("missing"),
        F.col("before.latest").alias("seen_before"),
        F.col("earliest").alias("seen_after"))


def meter_reconciliation(points: DataFrame, bucket_us: int = BUCKET_US) -> DataFrame:
    """How far each ride's meter advanced, beside the sum of its increments.

    Both cover the time from the ride's first meter reading (excluded) to its
    last.  Of several readings at one time the largest counts.  Repeated rows
    add to the sum each time, as they do in the revenue jobs.  Rides without
    readings at two different times are left out.
    """
    us, reading = timefn.micros("timestamp"), F.col("meter_reading").cast("double")
    rows = timed_points(points).select(
        "ride_id", us.alias("us"), timefn.bucket(us, bucket_us).alias("b"), F.col("meter_increment").cast("double").alias("dollars"),
        F.when(reading.isNotNull() & ~F.isnan(reading), F.struct(us.alias("us"), reading.alias("dollars"))).alias("read"))
    bucket = Window.partitionBy("ride_id", "b")
    rows = rows.withColumn("first", F.min("read.us").over(bucket)).withColumn("last", F.max("read.us").over(bucket))

    # a bucket's increments in the four ways that the ride's first and last reading can cut them
    after, until = F.col("us") > F.col("first"), F.col("us") <= F.col("last")
    cuts = {"whole": F.lit(True), "after": after, "until": until, "between": after & until}
    buckets = rows.groupBy("ride_id", "b").agg(
        # the first reading is the earliest, and the largest of those
        F.min(F.struct(F.col("read.us").isNull(), F.col("read.us").alias("us"), (-F.col("read.dollars")).alias("minus"))).alias("first"),
        F.max("read").alias("last"), *(F.sum(F.when(which, F.col("dollars"))).alias(name) for name, which in cuts.items()))
    ride = Window.partitionBy("ride_id")
    has_reading = F.when(F.col("last").isNotNull(), F.col("b"))
    spans = buckets.withColumn("from", F.min(has_reading).over(ride)).withColumn("to", F.max(has_reading).over(ride))
    starts, ends = F.col("b") == F.col("from"), F.col("b") == F.col("to")
    dollars = F.when(starts & ends, F.col("between")).when(starts, F.col("after")).when(ends, F.col("until")).otherwise(F.col("whole"))
    rides = spans.where(F.col("b").between(F.col("from"), F.col("to"))).groupBy("ride_id").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum(dollars).alias("summed_dollars"))
    return rides.where(F.col("last.us") > F.col("first.us")).select(
        "ride_id",
        timefn.ts_from_micros(F.col("first.us")).alias("first_ts"),
        timefn.ts_from_micros(F.col("last.us")).alias("last_ts"),
        (F.col("last.dollars") + F.col("first.minus")).alias("metered_dollars"),
        "summed_dollars")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): each ride in one ordered window.

MISSING_POINTS_SQL = """
WITH n AS (
  SELECT ride_id, point_idx, min("timestamp") AS earliest, max("timestamp") AS latest
  FROM ride_points WHERE ride_id IS NOT NULL AND point_idx IS NOT NULL GROUP BY ride_id, point_idx
),
g AS (
  SELECT *, lag(CAST(point_idx AS BIGINT)) OVER o AS before, lag(latest) OVER o AS seen_before
  FROM n WINDOW o AS (PARTITION BY ride_id ORDER BY point_idx)
)
SELECT ride_id, CAST(before + 1 AS INTEGER) AS first_missing, CAST(point_idx - 1 AS INTEGER) AS last_missing,
       point_idx - before - 1 AS missing, seen_before, earliest AS seen_after
FROM g WHERE point_idx - before > 1
"""

METER_RECONCILIATION_SQL = """
WITH t AS (SELECT *, epoch_us("timestamp") AS us FROM ride_points WHERE ride_id IS NOT NULL AND "timestamp" IS NOT NULL),
r AS (SELECT ride_id, us, max(CAST(meter_reading AS DOUBLE)) AS m FROM t
      WHERE meter_reading IS NOT NULL AND NOT isnan(meter_reading) GROUP BY ride_id, us),
f AS (SELECT ride_id, min(us) AS a, max(us) AS b, arg_min(m, us) AS ma, arg_max(m, us) AS mb FROM r GROUP BY ride_id)
SELECT f.ride_id, make_timestamp(any_value(a)) AS first_ts, make_timestamp(any_value(b)) AS last_ts,
       any_value(mb) - any_value(ma) AS metered_dollars, sum(CAST(meter_increment AS DOUBLE)) AS summed_dollars
FROM f JOIN t ON t.ride_id = f.ride_id AND t.us > f.a AND t.us <= f.b
GROUP BY f.ride_id
"""
