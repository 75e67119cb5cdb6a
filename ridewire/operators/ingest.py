"""From raw topic messages to ride records.

Every payload is decoded and parsed once per job, as column expressions;
the strict, permissive and dynamic readings are in ``functions.payload``.
All jobs here are narrow (no shuffle) except the ones that deduplicate
messages by topic position or group identical payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewire.functions import payload, timefn
from ridewire.schemas import PERMISSIVE_RIDE

RIDE_TOPIC = "test"
MINUTE_US = 60_000_000
MESSAGE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def of_topic(messages: DataFrame, topic: str | None = RIDE_TOPIC) -> DataFrame:
    """Messages of one topic (all of them when ``topic`` is None)."""
    return messages if topic is None else messages.where(F.col("topic") == F.lit(topic))


def decode_payload(messages: DataFrame) -> DataFrame:
    """Key and value bytes as UTF-8 text, with topic position and arrival time."""
    return messages.select(
        payload.utf8_text("key").alias("key_text"),
        payload.utf8_text("value").alias("value_text"),
        "topic",
        "partition",
        "offset",
        "timestamp",
    )


def drop_null_payloads(messages: DataFrame) -> DataFrame:
    """Messages that carry a payload (empty payloads are kept)."""
    return messages.where(F.col("value").isNotNull()).select(*MESSAGE_COLUMNS)


def filter_wellformed_json(messages: DataFrame) -> DataFrame:
    """Messages whose payload text begins with one complete JSON value."""
    text = payload.utf8_text("value")
    return (
        messages.select("topic", "partition", "offset", text.alias("value_text"))
        .where(payload.is_wellformed("value_text"))
    )


def parse_json_dynamic(messages: DataFrame) -> DataFrame:
    """Each well-formed payload's first JSON value as a variant column."""
    texts = messages.select("topic", "partition", "offset", payload.utf8_text("value").alias("t"))
    parsed = payload.with_parsed(texts, "t", "json")
    return parsed.where(F.col("json").isNotNull()).select("topic", "partition", "offset", "json")


def reserialize_json(messages: DataFrame) -> DataFrame:
    """Each well-formed payload rewritten as compact JSON (extra fields kept)."""
    texts = messages.select("partition", "offset", payload.utf8_text("value").alias("t"))
    parsed = payload.with_parsed(texts, "t", "v")
    return parsed.where(F.col("v").isNotNull()).select(
        "partition", "offset", F.to_json("v").alias("json_text")
    )


def with_validation(messages: DataFrame) -> DataFrame:
    """Add ``value_text``, the parsed variant ``v`` and the strict ``reason``
    (null for a valid ride record) to each message; the payload is parsed once."""
    staged = messages.withColumn("value_text", payload.utf8_text("value"))
    parsed = payload.with_parsed(staged, "value_text", "v")
    return parsed.withColumn("reason", payload.reject_reason("value", "value_text", F.col("v")))


def strict_ride_records(messages: DataFrame, topic: str | None = RIDE_TOPIC) -> DataFrame:
    """Complete, correctly typed ride records as typed camelCase rows."""
    checked = with_validation(of_topic(messages, topic))
    return checked.where(F.col("reason").isNull()).select(*payload.strict_fields(F.col("v")))


def payload_rejects(messages: DataFrame, topic: str | None = RIDE_TOPIC) -> DataFrame:
    """Messages strict validation rejects, with the first check they failed."""
    checked = with_validation(of_topic(messages, topic))
    return checked.where(F.col("reason").isNotNull()).select(
        "partition", "offset", "value_text", "reason"
    )


def permissive_ride_records(messages: DataFrame, topic: str | None = RIDE_TOPIC, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every payload read against the fixed nullable ride schema; of the message's own columns only ``keep`` stays."""
    text = payload.utf8_text("value")
    return of_topic(messages, topic).select(*keep, *payload.permissive_fields(text, PERMISSIVE_RIDE))


def keyed_rides(rides: DataFrame) -> DataFrame:
    """Permissively parsed rides that carry a ride id."""
    return rides.where(F.col("ride_id").isNotNull())


def session_events(rides: DataFrame) -> DataFrame:
    """The fields a ride session needs; rows without a ride id or time are dropped."""
    return rides.where(F.col("ride_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        F.col("ride_id").alias("sessionId"),
        "timestamp",
        F.col("ride_status").alias("rideStatus"),
        "latitude",
        "longitude",
        "point_idx",
    )


def record_lines(valid_text: DataFrame, text: str = "value_text") -> DataFrame:
    """Payload texts re-read against the fixed nullable schema, rows without
    a ride id dropped, each with its JSON line in ``value``."""
    rows = valid_text.select(*payload.permissive_fields(F.col(text), PERMISSIVE_RIDE))
    rows = rows.where(F.col("ride_id").isNotNull())
    return rows.withColumn("value", rows_as_json(rows.columns))


def valid_record_dump(messages: DataFrame, topic: str | None = RIDE_TOPIC) -> DataFrame:
    """Strictly valid messages, re-read permissively, each as one JSON line."""
    checked = with_validation(of_topic(messages, topic)).where(F.col("reason").isNull())
    return record_lines(checked)


JSON_LINE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
}


def rows_as_json(columns: list[str]):
    """One JSON object per row: nulls written as null, timestamps with all
    microsecond digits and a UTC offset."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), JSON_LINE_OPTIONS)


def rows_to_json_lines(rows: DataFrame) -> DataFrame:
    """Every row as one JSON text line, for a text sink."""
    return rows.select(rows_as_json(rows.columns).alias("value"))


def typed_points(messages: DataFrame, topic: str | None = RIDE_TOPIC) -> DataFrame:
    """Messages as typed, nullable ride points with arrival time and position.

    One row per (partition, offset); messages whose payload yields no usable
    field at all are left out.
    """
    text = payload.utf8_text("value")
    once = of_topic(messages, topic).dropDuplicates(["partition", "offset"])
    rows = once.select(
        "partition",
        "offset",
        *payload.wire_fields(text),
        F.col("timestamp").alias("arrival_ts"),
    )
    wire = [f for f in rows.columns if f not in ("partition", "offset", "arrival_ts")]
    any_field = F.lit(False)
    for name in wire:
        any_field = any_field | F.col(name).isNotNull()
    return rows.where(any_field).select(
        "partition",
        "offset",
        "ride_id",
        "point_idx",
        "latitude",
        "longitude",
        "timestamp",
        "meter_reading",
        "meter_increment",
        "ride_status",
        "passenger_count",
        "arrival_ts",
    )


def reject_rate_per_minute(messages: DataFrame, topic: str | None = RIDE_TOPIC) -> DataFrame:
    """Messages per arrival minute by validation outcome, with each outcome's share."""
    checked = with_validation(of_topic(messages, topic))
    counts = checked.groupBy(
        timefn.bucket(timefn.micros("timestamp"), MINUTE_US).alias("w"),
        F.coalesce(F.col("reason"), F.lit("valid")).alias("outcome"),
    ).agg(F.count(F.lit(1)).alias("messages"))
    per_minute = Window.partitionBy("w")
    return counts.select(
        timefn.ts_from_micros(F.col("w") * F.lit(MINUTE_US)).alias("window_start"),
        "outcome",
        "messages",
        (F.col("messages").cast("double") / F.sum("messages").over(per_minute)).alias("share"),
    )


def duplicate_deliveries(messages: DataFrame, topic: str | None = RIDE_TOPIC) -> DataFrame:
    """Payloads (exact bytes) delivered at two or more distinct topic positions."""
    rows = of_topic(messages, topic).where(F.col("value").isNotNull())
    positions = rows.groupBy("value", "partition", "offset").agg(F.min("timestamp").alias("ts"))
    per_payload = positions.groupBy("value").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("ts").alias("first_arrival"),
        F.max("ts").alias("last_arrival"),
    )
    return per_payload.where(F.col("deliveries") >= 2)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs whose result SQL can state exactly.

DROP_NULL_PAYLOADS_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType
FROM topic_messages WHERE value IS NOT NULL
"""

DUPLICATE_DELIVERIES_SQL = """
WITH d AS (
  SELECT value, "partition", "offset", min("timestamp") AS ts FROM topic_messages
  WHERE topic = 'test' AND value IS NOT NULL GROUP BY value, "partition", "offset"
)
SELECT value, count(*) AS deliveries, min(ts) AS first_arrival, max(ts) AS last_arrival
FROM d GROUP BY value HAVING count(*) >= 2
"""
