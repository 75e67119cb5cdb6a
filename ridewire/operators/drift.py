"""What producers really send, against the documented message schema."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewire.functions import payload
from ridewire.operators.ingest import RIDE_TOPIC, of_topic
from ridewire.session import ship_package

DOCUMENTED = {
    "string": ["ride_id", "timestamp", "ride_status"],
    "number": ["point_idx", "latitude", "longitude", "meter_reading", "meter_increment", "passenger_count"],
}
JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}  # others are numbers
# a member or array element with its type, as Spark spells the schema of a value, or the end of an object or array
PART = re.compile(r"(?:(`(?:[^`]|``)*`|\w+): )?([A-Z]+)(?:\([\d,]+\))?(<?)|(>)")


def shape_fields(shapes: list[str]) -> list[tuple[str, str]]:
    """Distinct paths and JSON types of all object members in ``shapes``; arrays are not entered."""
    found = set()
    for shape in shapes:
        within: list[tuple | None] = []  # paths of the open objects, None for arrays and what they hold
        for name, kind, opens, closes in PART.findall(shape):
            if closes:
                within.pop()
                continue
            path = () if not within else None
            if name and within[-1] is not None:
                path = (*within[-1], name[1:-1].replace("``", "`") if name[0] == "`" else name)
                found.add((".".join(path), JSON_TYPES.get(kind, "number")))
            if opens:
                within.append(path if kind == "OBJECT" else None)
    return sorted(found)


def payload_schema_drift(messages: DataFrame, topic: str | None = RIDE_TOPIC) -> DataFrame:
    """Every field and JSON type in the topic's well-formed objects, and whether the documented schema has it.

    Messages are counted by the schema of their whole payload first, so fields
    are listed once per distinct schema and not once per message.  Rows of one
    (partition, offset) are one message.
    """
    ship_package(messages.sparkSession)
    texts = of_topic(messages, topic).select("partition", "offset", "timestamp", payload.utf8_text("value").alias("t"))
    shaped = payload.with_parsed(texts, "t").select("partition", "offset", "timestamp", F.schema_of_variant("v").alias("shape"))
    arrivals = F.min("timestamp").alias("first_arrival"), F.max("timestamp").alias("last_arrival")
    once = shaped.where(F.col("shape").startswith("OBJECT<")).groupBy("partition", "offset").agg(
        F.array_sort(F.collect_set("shape")).alias("shapes"), *arrivals)
    schemas = once.groupBy("shapes").agg(
        F.count("*").alias("messages"), F.min("first_arrival").alias("first_arrival"), F.max("last_arrival").alias("last_arrival"))
    fields = F.udf(shape_fields, "array<struct<path string, type string>>")
    known = F.lit(False)
    for kind, names in DOCUMENTED.items():
        known |= (F.col("type") == kind) & F.col("path").isin(names)
    return (schemas.select("messages", "first_arrival", "last_arrival", F.inline(fields("shapes")))
            .groupBy("path", "type").agg(F.sum("messages").alias("messages"), F.min("first_arrival").alias("first_arrival"),
                                         F.max("last_arrival").alias("last_arrival"))
            .withColumn("documented", known))
