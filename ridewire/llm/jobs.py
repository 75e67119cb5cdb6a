"""Training-data jobs over stored tables: functions of ``(spark, tables_folder)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewire.llm import (collocations, exact_dedup, maxent_lm, mixture, near_dedup, packing, quality, surrogates, toxicity,
                          vector_search, warc)
from ridewire.llm.common import read_table
from ridewire.session import new_run_dir

TOKENIZER_FILE = "word_bpe_49k.json"

# Weights by domain, then language; the sources below share alike.  The large
# crawl source is a domain of its own, and smaller languages get a little more
# than they have.
CRAWL_SOURCE = "src0"
MIXTURE_WEIGHTS = {
    "domain": {"crawl": 0.35, "curated": 0.65},
    "language": {"en": 0.5, "de": 0.2, "fr": 0.16, "es": 0.14},
}


def tokenizer_json(folder: str | None = None) -> str:
    """The tokenizer's definition, from a folder or that named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def nearest_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """Five nearest vectors of every fiftieth vector, among all others."""
    return vector_search.nearest_vectors(read_table(spark, tables, "embeddings"), F.col("vec_id") % 50 == 0)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, with a third of the labels held out."""
    return toxicity.held_out_toxicity(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))


def exact_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the one that stays of those with the same text."""
    return exact_dedup.exact_duplicates(read_table(spark, tables, "documents"))


def document_language_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log-probability of every document, with a tenth held out of training."""
    return maxent_lm.language_scores(read_table(spark, tables, "documents"))


def documents_with_stand_ins(spark: SparkSession, tables: str, key: str | None = None) -> DataFrame:
    """Every document with personal data replaced; set RIDEWIRE_SURROGATE_KEY to a secret."""
    key = key or os.environ.get("RIDEWIRE_SURROGATE_KEY", "not secret")
    return surrogates.replace_personal_data(read_table(spark, tables, "documents"), key)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, with a fifth of the labels held out."""
    return quality.quality_scores(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))


def mixed(docs: DataFrame) -> DataFrame:
    """``docs`` mixed to ``MIXTURE_WEIGHTS``, as many words as they have in all."""
    levels = {"domain": F.when(F.col("doc.source") == CRAWL_SOURCE, "crawl").otherwise("curated"),
              "language": F.col("doc.lang"), "origin": F.col("doc.source")}
    return mixture.mix(docs, levels, MIXTURE_WEIGHTS)


def document_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents the mixture takes, and in which epochs."""
    return mixed(read_table(spark, tables, "documents")).select("doc.doc_id", "domain", "language", "origin", "epoch", "tokens")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Pieces of all documents in sequences of 2,048 tokens, with a checksum of each."""
    return packing.pack_documents(read_table(spark, tables, "documents"), tokenizer_json(), with_ids=False)


def near_duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_dedup.near_duplicates(read_table(spark, tables, "documents"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored page as its record in newly written web archives gives it back."""
    folder = f"{new_run_dir(spark, 'web-archives')}/archives"
    warc.write_archives(read_table(spark, tables, "pages"), folder)

    def page(name: str) -> Column:
        return F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

    return warc.read_archives(spark, folder).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "problem")


def collocated_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep together most."""
    return collocations.mine_phrases(read_table(spark, tables, "documents"))
