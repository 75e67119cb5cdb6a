"""Stored tables: one Parquet dataset per table name under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridewire.functions.payload import permissive_fields
from ridewire.schemas import WIRE_RIDE


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(table_path(base, name))


def read_json_lines(spark: SparkSession, path: str, schema: StructType = WIRE_RIDE) -> DataFrame:
    """Text files with a JSON object on each line, read against a fixed schema.

    Returns ``line`` and the schema's fields, read by the rules for message
    payloads: what does not fit is null, and every line stays.
    """
    lines = spark.read.text(path)
    return lines.select(F.col("value").alias("line"), *permissive_fields("value", schema))
