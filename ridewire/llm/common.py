"""Helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewire.session import new_run_dir, ship_package


def stored(df: DataFrame, name: str, narrow: bool = False, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps then read one committed copy: a lost executor costs a
    re-read, never a recomputation that could split the rows differently.
    ``narrow`` is for tables of ids: they are written by four tasks per core
    of the cluster rather than one per shuffle partition.  ``rows_per_file``
    (0: no limit) is for rows of many megabytes: Spark reads thousands of a
    file's rows at once.
    """
    spark = df.sparkSession
    if narrow:
        df = df.coalesce(4 * spark.sparkContext.defaultParallelism)
    path = f"{new_run_dir(spark, name)}/table"
    df.write.option("compression", "zstd").option("maxRecordsPerFile", rows_per_file).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """The stored table ``<tables>/<name>.parquet``."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """Fold number of a row: CRC-32 of the key as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string")) % folds


def rows_with_ids(docs: DataFrame, ids: DataFrame, digest: Column) -> DataFrame:
    """One row of ``docs`` for each doc_id and text in ``ids`` (a null id matches null).

    ``ids`` holds ``doc_id``, the text's ``digest`` as the given column makes it
    from ``docs``, and ``repeats``: whether several rows of ``docs`` have both.
    Only those rows are shuffled whole to keep one of each.
    """
    marked = docs.withColumn("__digest", digest)

    def matching(wanted: DataFrame) -> DataFrame:
        wanted = wanted.select(F.col("doc_id").alias("__wanted_id"), F.col("digest").alias("__wanted_digest"))
        same = marked["doc_id"].eqNullSafe(wanted["__wanted_id"]) & (marked["__digest"] == wanted["__wanted_digest"])
        return marked.join(wanted, same, "left_semi")

    single = matching(ids.where(~F.col("repeats")))
    repeated = ids.where("repeats")
    if not repeated.isEmpty():
        single = single.unionByName(matching(repeated).dropDuplicates(["doc_id", "__digest"]))
    return single.drop("__digest")


def python_ready(df: DataFrame) -> DataFrame:
    """``df``, after making this package importable by its Python workers."""
    ship_package(df.sparkSession)
    return df
