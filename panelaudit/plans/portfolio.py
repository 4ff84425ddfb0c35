"""One validation run over every product, with all results in one shared store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelaudit.plans import findings, runs
from panelaudit.sources.panel import PanelTypeError, load_panel
from panelaudit.sources.storage import run_dir
from panelaudit.sources.tables import Product, read_products, table_exists

STATUS_SCHEMA = ("product_code string, product_type string, status string, rows bigint, months bigint, "
                 "high bigint, medium bigint, low bigint")


def _validated(spark: SparkSession, data_dir: str, product: Product, out_dir: str, run_date: dt.date) -> tuple:
    """Status, rows, months and issue counts of one product; writes its results if its panel can be validated."""
    status, size = "no panel", (None, None)
    if product.panel_table and table_exists(spark, data_dir, product.panel_table):
        try:
            panel = load_panel(spark, data_dir, product.code)
        except PanelTypeError:
            status = "type error"
        else:
            status = "validated"
            size = tuple(panel.agg(F.count(F.lit(1)), F.count_distinct("rpt_mth")).first())
    found = (runs.validation_run(spark, data_dir, product.code, out_dir, run_date) if status == "validated"
             else runs.external_findings(spark, data_dir, product.code, run_date))
    return status, *size, *findings.impact_totals(found).select("high", "medium", "low").first()


def portfolio_validation_run(spark: SparkSession, data_dir: str, out_dir: str | None = None, run_date: dt.date | None = None) -> DataFrame:
    """Validate every product with a delivered panel and report how each product came out.

    Products are few configuration rows and run one after another, each as Spark jobs over its
    panel.  A product whose run fails doesn't stop the others; the failures are raised together
    at the end, when the results of the others are written.  A rerun into the same ``out_dir``
    replaces only the results of the products that it validated.
    """
    out_dir, run_date = out_dir or run_dir(spark, "portfolio"), run_date or dt.date.today()
    lines, failures = [], []
    for product in read_products(spark, data_dir).values():
        try:
            lines.append((product.code, product.product_type, *_validated(spark, data_dir, product, out_dir, run_date)))
        except Exception as failure:
            failure.add_note(f"while validating product {product.code}")
            failures.append(failure)
    if failures:
        raise ExceptionGroup("some products could not be validated", failures)
    return spark.createDataFrame(lines, STATUS_SCHEMA)
