"""Streaming counts, full runs and written results on the smallest delivered tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from panelaudit import jobs
from panelaudit.plans import evidence, findings, registry, runs
from panelaudit.sources.panel import load_panel
from panelaudit.sources.tables import read_dictionary
from panelaudit.streaming import record_counts


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_counts_equal_batch_counts_and_survive_restart(spark, sf0001):
    base = tempfile.mkdtemp(prefix="stream-test-")
    checkpoint, output = os.path.join(base, "checkpoint"), os.path.join(base, "counts")
    out = record_counts.run_record_counts(spark, sf0001, checkpoint=checkpoint, output=output)
    first = _rows(spark.read.parquet(out))
    assert first == _rows(jobs.record_count_trend(spark, sf0001))
    # Restarting from the same checkpoint finds no new delivery and counts nothing twice.
    record_counts.run_record_counts(spark, sf0001, checkpoint=checkpoint, output=output)
    assert _rows(spark.read.parquet(output)) == first


def test_category_call_skips_checks_whose_columns_are_absent(spark, sf0001):
    dictionary = read_dictionary(spark, sf0001)
    panel = load_panel(spark, sf0001, dictionary=dictionary).drop("dt_end", "fwd_amt")
    got = runs.validate(panel, dictionary, "TL01", "term", ["term", "data_quality"])
    ids = {r.check_id for r in got.collect()}
    assert "TM1" not in ids and "TM2" not in ids
    required = {r.variable for r in got.filter(F.col("check_id") == "DQ0").collect()}
    assert "fwd_amt" in required


def test_unknown_category_raises(spark, sf0001):
    try:
        registry.checks_for(["no_such_category"], "term")
    except ValueError:
        return
    raise AssertionError("an unknown category must raise")


def test_full_run_writes_every_table(spark, sf0001):
    out_dir = tempfile.mkdtemp(prefix="run-test-")
    got = runs.validation_run(spark, sf0001, "TL01", out_dir)
    ids = [r.check_id for r in got.collect()]
    assert "SA0" in ids or "DQ_ATT" in ids
    positions = [r.position for r in got.collect()]
    assert positions == sorted(positions) == list(range(1, len(positions) + 1))
    for table in ("findings", "issues", "summary", "metrics", "examples", "cases"):
        written = spark.read.parquet(os.path.join(out_dir, table))
        assert written.filter(F.col("product") == "TL01").count() > 0, table
    totals = findings.impact_totals(got).first()
    assert totals.total == len([r for r in got.collect() if not r.reference_only])


def test_revolving_run_has_limit_checks_and_no_term_checks(spark, sf0001):
    got = runs.validation_run(spark, sf0001, "RC01", tempfile.mkdtemp(prefix="run-test-"))
    prefixes = {r.check_id[:2] for r in got.collect()}
    assert "TM" not in prefixes
    assert "RV" in prefixes


def test_impact_override_raises_example_checks_to_high(spark, sf0001):
    got = jobs.high_impact_examples_with_override(spark, sf0001)
    checks = {r.check_id for r in got.select("check_id").distinct().collect()}
    assert checks and checks <= set(evidence.EXAMPLE_CHECKS)
    # Every fired example-giving rule of the run is now a High issue with its examples kept, exactly as
    # the whole run reports them.
    panel, final, dictionary = runs.run_findings(spark, sf0001, "TL01",
                                                 impacts={c: "High" for c in evidence.EXAMPLE_CHECKS})
    high = {r.check_id for r in findings.issue_log(final).filter(F.col("impact") == "High").collect()}
    assert checks == high & set(evidence.EXAMPLE_CHECKS)
    whole = runs.high_impact_examples(findings.issue_log(final), evidence.example_rows(panel, dictionary))
    assert sorted(map(str, got.collect())) == sorted(map(str, whole.collect()))
    assert got.groupBy("check_id", "variable").count().agg(F.max("count")).first()[0] <= 20
    assert jobs.high_impact_examples(spark, sf0001).count() == 0


def test_results_written_as_csv_carry_nested_values_as_text(spark):
    out = tempfile.mkdtemp(prefix="results-csv-")
    table = spark.createDataFrame(
        [("TL01", "LG1", ["LGD", "Data"], {"hits": 3.0}), ("TL01", "DQ0", [], {}), ("RC01", "RV2", None, None)],
        "product string, check_id string, parameters array<string>, stats map<string,double>")
    written = {r.table: r.rows for r in runs.write_results({"issues": table}, out, fmt="csv").collect()}
    assert written == {"issues": 3}
    back = {r.check_id: (r.product, r.parameters, r.stats) for r in
            spark.read.option("header", True).csv(os.path.join(out, "issues")).collect()}
    assert back["LG1"] == ("TL01", "LGD, Data", '{"hits":3.0}')
    assert back["RV2"] == ("RC01", None, None)
    parquet = tempfile.mkdtemp(prefix="results-parquet-")
    assert runs.write_results({"issues": table}, parquet).first().rows == 3
    with pytest.raises(ValueError):
        runs.write_results({"issues": table}, out, fmt="xlsx")
