"""Panels delivered as CSV load to the same canonical panel as the Parquet delivery."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from panelaudit.sources.panel import load_panel, load_renamed
from panelaudit.sources.storage import SHUFFLE_CLEANUP_SETTING, written
from panelaudit.sources.tables import read_dictionary, read_table

from .conftest import data_root

CONFIG_TABLES = ("column_mapping", "products", "variable_dictionary")


def _csv_delivery(spark, source_dir: str, dates_as_text: bool = False) -> str:
    """A data folder holding the term panel of ``source_dir`` as CSV and its configuration as Parquet."""
    target = tempfile.mkdtemp(prefix="csv-delivery-")
    for t in CONFIG_TABLES:
        read_table(spark, source_dir, t).write.parquet(os.path.join(target, f"{t}.parquet"))
    panel = read_table(spark, source_dir, "term_panel")
    if dates_as_text:
        # Dates written as plain text, as a spreadsheet export would deliver them.
        panel = panel.withColumn("dt_opened", F.date_format("dt_opened", "yyyy-MM-dd"))
    (panel.write.option("header", True).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .csv(os.path.join(target, "term_panel.csv")))
    return target


def _same(a, b):
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_csv_panel_with_given_schema_equals_parquet_panel(spark, folder):
    source = os.path.join(data_root(), folder)
    target = _csv_delivery(spark, source)
    schema = read_table(spark, source, "term_panel").schema
    from_csv = load_panel(spark, target, "TL01", source_format="csv", schema=schema)
    _same(from_csv, load_panel(spark, source, "TL01"))


def test_csv_panel_with_inferred_types_keeps_values_and_parses_text_dates(spark, sf0001):
    target = _csv_delivery(spark, sf0001, dates_as_text=True)
    renamed = load_renamed(spark, target, "TL01", source_format="csv")
    assert dict(renamed.dtypes)["rpt_mth"] in ("int", "bigint")
    from_csv = load_panel(spark, target, "TL01", source_format="csv", dictionary=read_dictionary(spark, sf0001))
    from_parquet = load_panel(spark, sf0001, "TL01")
    assert dict(from_csv.dtypes)["dt_start"] == "date"
    # Inferred integer columns compare as doubles; timestamps are left out of the value comparison.
    cols = [c for c in from_parquet.columns if c != "load_ts"]
    as_double = [F.col(c).cast("double").alias(c) if t in ("int", "bigint", "double") else F.col(c)
                 for c, t in from_parquet.select(*cols).dtypes]
    _same(from_csv.select(*as_double), from_parquet.select(*as_double))


def test_unknown_format_is_refused(spark, sf0001):
    with pytest.raises(ValueError):
        load_panel(spark, sf0001, "TL01", source_format="json")


def test_written_tables_leave_no_shuffle_files(spark):
    def shuffle_files() -> set[str]:
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in files.mkString("\n").split("\n") if os.path.basename(name).startswith("shuffle_")}

    before, setting = shuffle_files(), spark.conf.get(SHUFFLE_CLEANUP_SETTING, None)
    table = written(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).agg(F.count("*").alias("n")), "counts")
    assert {r["k"]: r["n"] for r in table.collect()} == {k: 143 if k < 6 else 142 for k in range(7)}
    assert not shuffle_files() - before
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) == setting
