"""Sinks for micro-batch output: topics, JSON lines and a batch-keyed ledger.

Each writer takes a micro-batch and its id and writes to a folder named by
the id, replacing it when Spark replays the batch after a failure, so a
restarted query neither loses nor doubles rows.  The Kafka writer cannot
replace what it already sent: a replayed batch may publish twice (the
topic's usual at-least-once delivery).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


class BatchLedger:
    """Rows of every micro-batch, stored as Parquet under ``batch_id=<id>``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(batch_folder(self.root, batch_id))

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.root).withColumn("batch_id", F.col("batch_id").cast("bigint"))


class TopicPublisher:
    """Publishes a ``value`` column, keyless, to a topic.

    With ``bootstrap_servers`` it writes to the broker; otherwise it keeps
    the messages as Parquet under ``<folder>/<topic>/batch_id=<id>``.
    """

    def __init__(self, topic: str, bootstrap_servers: str | None = None, folder: str | None = None):
        if not bootstrap_servers and not folder:
            raise ValueError("give bootstrap_servers or a folder")
        self.topic = topic
        self.bootstrap_servers = bootstrap_servers
        self.folder = folder.rstrip("/") if folder else None

    def publish(self, df: DataFrame, batch_id: int) -> None:
        messages = df.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary"))
        if self.bootstrap_servers:
            (
                messages.write.format("kafka")
                .option("kafka.bootstrap.servers", self.bootstrap_servers)
                .option("topic", self.topic)
                .save()
            )
        else:
            messages.write.mode("overwrite").parquet(batch_folder(f"{self.folder}/{self.topic}", batch_id))

    def read(self, spark: SparkSession) -> DataFrame:
        """Published messages of a folder-backed topic, with their batch."""
        return spark.read.parquet(f"{self.folder}/{self.topic}")


class JsonLinesSink:
    """Writes a ``value`` column of JSON text as text files, one line per row."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.select("value").write.mode("overwrite").text(batch_folder(self.folder, batch_id))

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.text(self.folder)


def latest_per_key(ledger_rows: DataFrame, keys: list[str], order: str = "batch_id") -> DataFrame:
    """Newest row per key of an update-mode changelog (by ``order``)."""
    others = [c for c in ledger_rows.columns if c not in keys and c != order]
    newest = ledger_rows.groupBy(*keys).agg(F.max(F.struct(order, *others)).alias("r"))
    return newest.select(*keys, *[F.col(f"r.{c}").alias(c) for c in others])
