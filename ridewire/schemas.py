"""Fixed schemas of the ride data model.

Schemas are never inferred: the topic carries untrusted JSON, so every
reader states the types it expects and turns what does not fit into nulls
or rejects.
"""

from __future__ import annotations

from pyspark.sql import types as T

# A message as a topic reader returns it (the Kafka source's columns).
MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The nullable ride record read permissively from a payload, in the order
# the permissive reader returns it.
PERMISSIVE_RIDE = T.StructType(
    [
        T.StructField("ride_id", T.StringType()),
        T.StructField("point_idx", T.IntegerType()),
        T.StructField("latitude", T.FloatType()),
        T.StructField("longitude", T.FloatType()),
        T.StructField("meter_increment", T.FloatType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("ride_status", T.StringType()),
    ]
)

# All nine wire fields, read by the same permissive rules.
WIRE_RIDE = T.StructType(
    [
        T.StructField("ride_id", T.StringType()),
        T.StructField("point_idx", T.IntegerType()),
        T.StructField("latitude", T.FloatType()),
        T.StructField("longitude", T.FloatType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("meter_reading", T.FloatType()),
        T.StructField("meter_increment", T.FloatType()),
        T.StructField("ride_status", T.StringType()),
        T.StructField("passenger_count", T.IntegerType()),
    ]
)

# Stored point history: the wire fields plus when the point reached the stream.
RIDE_POINT = T.StructType(WIRE_RIDE.fields + [T.StructField("arrival_ts", T.TimestampType())])

# The strictly validated record; the timestamp stays as the text sent.
STRICT_RIDE = T.StructType(
    [
        T.StructField("rideId", T.StringType(), False),
        T.StructField("pointIdx", T.IntegerType(), False),
        T.StructField("latitude", T.FloatType(), False),
        T.StructField("longitude", T.FloatType(), False),
        T.StructField("meterIncrement", T.FloatType(), False),
        T.StructField("timestamp", T.StringType(), False),
        T.StructField("rideStatus", T.StringType(), False),
    ]
)

# One snapshot of a live ride session.
SESSION_UPDATE = T.StructType(
    [
        T.StructField("sessionId", T.StringType()),
        T.StructField("latitude", T.FloatType()),
        T.StructField("longitude", T.FloatType()),
        T.StructField("startTimestamp", T.LongType()),
        T.StructField("durationMs", T.LongType()),
        T.StructField("expired", T.BooleanType()),
    ]
)

# Landed snapshots carry the micro-batch that emitted them.
LANDED_SESSION_UPDATE = T.StructType(
    SESSION_UPDATE.fields + [T.StructField("batch_id", T.LongType())]
)

OFFSET_COMMIT = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("metadata", T.StringType()),
    ]
)
