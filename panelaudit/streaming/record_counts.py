"""Rows per reported month, maintained as panel deliveries arrive as a stream.

The panel files are read with Structured Streaming using the panel's own
schema, loaded row by row exactly as ``load_panel`` does (renamed, month
normalized, excluded months dropped), and counted per month.  The running
counts are state in the checkpoint, one row per month, so late rows for an old
month simply update that month.  Every micro-batch rewrites the complete
(month-sized) result, which makes the sink idempotent: after a restart from the
checkpoint no row is lost and none is counted twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelaudit.sources.panel import MONTH, prepare_panel, rename_to_canonical
from panelaudit.sources.storage import run_dir
from panelaudit.sources.tables import read_product, table_path


def stream_panel(spark: SparkSession, data_dir: str, product: str = "TL01",
                 max_files_per_trigger: int = 1000) -> DataFrame:
    """The product's panel files as a stream of loaded rows."""
    prod = read_product(spark, data_dir, product)
    path = table_path(data_dir, prod.panel_table)
    schema = spark.read.parquet(path).schema
    source = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", max_files_per_trigger))
    # On distributed storage (a URI such as s3a:// or hdfs://) a table is a folder of part files;
    # a plain local path may also be one delivered file.
    if "://" in path or os.path.isdir(path):
        raw = source.parquet(path)
    else:
        # A single delivered file: watch its folder, admitting only files with its name.
        raw = source.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return prepare_panel(rename_to_canonical(raw, prod.mapping), prod)


def monthly_counts(rows: DataFrame) -> DataFrame:
    """Streaming aggregate: rows per non-null month."""
    return (rows.filter(F.col(MONTH).isNotNull())
            .groupBy(F.col(MONTH).alias("month")).agg(F.count(F.lit(1)).alias("rows")))


def run_record_counts(spark: SparkSession, data_dir: str, product: str = "TL01",
                      checkpoint: str | None = None, output: str | None = None) -> str:
    """Process every delivery available now; returns the folder holding the current counts."""
    base = run_dir(spark, "record-counts") if checkpoint is None or output is None else None
    checkpoint = checkpoint or os.path.join(base, "checkpoint")
    output = output or os.path.join(base, "counts")

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(output)

    query = (monthly_counts(stream_panel(spark, data_dir, product)).writeStream
             .outputMode("complete")
             .foreachBatch(publish)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return output


def streaming_record_counts(spark: SparkSession, data_dir: str, product: str = "TL01") -> DataFrame:
    """Rows per month after all deliveries have been streamed in."""
    out = run_record_counts(spark, data_dir, product)
    return spark.read.schema("month date, rows bigint").parquet(out)
