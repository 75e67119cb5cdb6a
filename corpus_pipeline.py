"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of ``(spark, docs, tables_folder)``.  Toxic documents
go, equal texts and near-duplicates are reduced to one document each, the rest
is mixed to target weights and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridewire.llm import exact_dedup, jobs, near_dedup, packing, toxicity
from ridewire.llm.common import read_table, stored


def remove_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return toxicity.without_toxic(docs, read_table(spark, tables, "labels"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return exact_dedup.without_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return near_dedup.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return jobs.mixed(docs).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return packing.pack_documents(docs, jobs.tokenizer_json())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact duplicates", remove_exact_copies),
    ("near duplicates", remove_near_copies),
    ("mixture", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply every stage to the stored documents, each on what the one before kept."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
