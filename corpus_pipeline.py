"""From raw documents to training sequences: the corpus operators applied one after another.

Each stage takes ``(spark, docs, sf_dir)`` and returns a table; all but the last return
the columns of the documents.  Empty tables pass through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelaudit.llm import jobs, quality, similar_sets, suffix_repeats
from panelaudit.sources.storage import run_dir, shuffles_removed


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the word rules or lie outside their language's perplexity band."""
    return quality.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return similar_sets.one_per_group(docs)


def unrepeated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that repeat across or within documents."""
    return suffix_repeats.without_repeats(docs)


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut every remaining document into training sequences."""
    return jobs.packed_documents(docs)


STAGES = [("quality rules", good_documents), ("near duplicates", distinct_documents),
          ("repeated passages", unrepeated_documents), ("packing", packed_documents)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents of ``sf_dir``; each stage's table is written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        rows = stage(spark, docs, sf_dir)
        with shuffles_removed(spark):
            rows.write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
