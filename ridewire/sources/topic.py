"""The ride topic as a stream.

In production the topic is read with Spark's Kafka source (its jar must be
on the classpath).  The same columns can come from Parquet files that hold
captured messages (a landed topic or a replay), so every job runs
unchanged without a broker.  Both read from the earliest position, and
each consumer's position lives in its query checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewire.schemas import MESSAGE
from ridewire.session import new_run_dir

RIDE_TOPIC = "test"
ROW_GROUP_BYTES = 2 << 20


def kafka_options(
    bootstrap_servers: str,
    topic: str = RIDE_TOPIC,
    starting_offsets: str = "earliest",
    group_id: str | None = None,
    max_offsets_per_trigger: int | None = None,
    fail_on_data_loss: bool = True,
) -> dict[str, str]:
    """Options of the Kafka source subscribed to ``topic``.

    By default a query stops when offsets it has not read are gone from the
    broker, rather than passing over the gap in silence."""
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if group_id:
        opts["kafka.group.id"] = group_id
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def _local_file(path: str) -> str | None:
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" in local:
        return None
    return local if os.path.isfile(local) else None


def message_files_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of captured messages stored as Parquet under ``path``.

    ``path`` is a folder of files, or a single file (its folder is listed
    with a file-name filter, since a file stream needs a folder).
    """
    reader = spark.readStream.schema(MESSAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    single = _local_file(path)
    if single:
        reader = reader.option("pathGlobFilter", os.path.basename(single))
        return reader.parquet(os.path.dirname(single))
    return reader.parquet(path)


def write_triggers(messages: DataFrame, folder: str) -> None:
    """Store messages as one file for each ``batch_id``, written in that order.

    A stream over ``folder`` that takes one file per trigger then reads what
    the recorded job read in each of its triggers.  The messages are parted by
    trigger in one pass, and the files have row groups small enough that
    several tasks share the reading of a trigger.
    """
    spark = messages.sparkSession
    parted = messages.select("batch_id", *MESSAGE.names)
    path = f"{new_run_dir(spark, 'parted-triggers')}/table"
    parted.write.partitionBy("batch_id").parquet(path)
    parted = spark.read.schema(parted.schema).parquet(path)
    for (trigger,) in sorted(parted.select("batch_id").distinct().collect()):
        of_trigger = parted.where(F.col("batch_id") == trigger).select(*MESSAGE.names)
        of_trigger.coalesce(1).write.mode("append").option("parquet.block.size", ROW_GROUP_BYTES).parquet(folder)


def topic_stream(
    spark: SparkSession,
    topic: str = RIDE_TOPIC,
    bootstrap_servers: str | None = None,
    files: str | None = None,
    starting_offsets: str = "earliest",
    group_id: str | None = None,
    max_per_trigger: int | None = None,
) -> DataFrame:
    """Messages of ``topic`` from a broker or, with ``files``, from captured Parquet."""
    if bootstrap_servers:
        opts = kafka_options(bootstrap_servers, topic, starting_offsets, group_id, max_per_trigger)
        return spark.readStream.format("kafka").options(**opts).load()
    if not files:
        raise ValueError("give bootstrap_servers for a broker or files for captured messages")
    stream = message_files_stream(spark, files, max_per_trigger)
    return stream.where(F.col("topic") == F.lit(topic))
