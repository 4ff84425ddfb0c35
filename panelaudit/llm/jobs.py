"""Jobs over the delivered corpus tables; each takes ``(spark, data_dir)`` and returns a table.

Tokenizer files are read from the folder named by the environment variable
``TOKENIZER_DIR`` unless a folder is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelaudit.llm import byte_pairs, collocations, inner_products, lattice, licences, packing, quality, repeated_passages, secret_scan, similar_sets, suffix_repeats, warc


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _vocabulary(name: str, tokenizer_dir: str | None) -> byte_pairs.Vocabulary:
    return byte_pairs.Vocabulary.load(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics and the quality verdict of every document."""
    return quality.judge(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document cut into training sequences of power-of-two lengths."""
    return packing.packing_digests(_table(spark, data_dir, "documents"), _vocabulary("word_bpe_49k.json", tokenizer_dir))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded to byte-pair ids and decoded again, as digests."""
    return byte_pairs.round_trip_digests(_table(spark, data_dir, "documents"), _vocabulary("byte_bpe_50k.json", tokenizer_dir))


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The training sequences of ``docs`` with their token ids."""
    return packing.pack(docs, _vocabulary("word_bpe_49k.json", tokenizer_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    return inner_products.top_products(_table(spark, data_dir, "embeddings"), F.col("id") % 50 == 0)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives and read back, repeated payloads stored once."""
    return warc.archive_pages(_table(spark, data_dir, "pages"))


def page_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence each page declares or inherits from its directories."""
    return licences.scan(_table(spark, data_dir, "pages"))


def document_likelihoods(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The log probability of every document under the subword lattice and under single words."""
    pieces = lattice.Lattice.load(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return lattice.score_documents(_table(spark, data_dir, "documents"), pieces)


def unrepeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the byte strings that repeat anywhere, as counts and a digest."""
    found = suffix_repeats.remove_repeats(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def unrepeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the word passages that repeat anywhere, as counts and a digest."""
    found = repeated_passages.remove_repeats(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return similar_sets.near_duplicates(_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document, as counts, a digest and a list of places."""
    return secret_scan.secret_digests(_table(spark, data_dir, "documents"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of every language in the documents."""
    return collocations.collocations(_table(spark, data_dir, "documents"))
