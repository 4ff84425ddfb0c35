"""Validation runs: check categories, a product's full run, and its written results.

``validate`` runs the enabled checks of the chosen categories on one loaded
panel and gathers their findings.  Most checks read summaries of the panel (by
month, by account, by account and month) that a run computes once; the panel is
never held in memory.  Each check's findings are a handful of rows and are
gathered on the driver as plain rows; only these small results ever leave the
executors.

``validation_run`` is the whole job for one product: load, validate, add the
attestation findings, tag downstream uses, order, attach display names, build
the evidence and metric tables and write everything under a results folder,
partitioned by product.  It returns the written findings, read back.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import os
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelaudit.operators.rules import counts_of_rules, rule_outcome
from panelaudit.plans import evidence, findings, registry
from panelaudit.sources.panel import load_panel
from panelaudit.sources.storage import run_dir
from panelaudit.sources.tables import Variable, read_dictionary, read_product, read_table

# Impacts a check may be configured with.
IMPACTS = ("High", "Medium", "Low")


@dataclasses.dataclass
class Outcome:
    """What a run found: its findings, the small results of its checks by id, and the summaries that the checks read."""

    findings: DataFrame
    results: dict[str, DataFrame]
    summaries: dict[str, DataFrame]


def validate_with_results(panel: DataFrame, dictionary: dict[str, Variable], product: str,
                          product_type: str = "term", categories: Iterable[str] = registry.CATEGORIES,
                          run_date: dt.date | None = None, enable: Iterable[str] = (), all_checks: bool = False,
                          parallelism: int = 8, impacts: Mapping[str, str] | None = None,
                          checks: Iterable[str] | None = None, with_cases: bool = False) -> Outcome:
    """Findings of the enabled checks, with the results and summaries behind them.

    The panel is read once per summary (``registry.READS``) and once by each check that
    needs its rows.  Results shaped by month, variable, segment or cohort are brought
    back once as small local tables, so findings and the metric series read them without
    running the check again.  Lists of offending accounts stay distributed and are only
    counted.  ``impacts`` overrides the configured impact of the named checks; ``checks``,
    when given, keeps only the named checks.  ``with_cases`` also counts by account the
    rules that only case histories need, and adds the maturities of accounts.
    """
    spark = panel.sparkSession
    run_date = run_date or dt.date.today()
    enable = set(enable)
    only = set(checks) if checks is not None else None
    specs = [with_impact(s, impacts) for s in registry.checks_for(list(categories), product_type)
             if (s.enabled or all_checks or s.check_id in enable) and all(c in panel.columns for c in s.needs)
             and (only is None or s.check_id in only)]
    rules = {s.check_id: s for s in specs if s.rule is not None}
    others = [s for s in specs if s.rule is None]
    counted = {name: s.rule for name, s in rules.items()} | (evidence.case_rules(panel, dictionary) if with_cases else {})
    read = {s.check_id for s in others} | ({"TM4"} & set(evidence.account_cases(panel)) if with_cases else set())
    summaries = registry.shared_summaries(panel, dictionary, read, counted, parallelism)
    accounts = summaries["accounts"].agg(F.count("eid")).first()[0] if "accounts" in summaries else None

    def run_one(spec: findings.CheckSpec):
        result = spec.run(summaries[registry.READS.get(spec.check_id, "panel")], dictionary)
        if spec.shape != "list":
            result = spark.createDataFrame(result.collect(), result.schema)
        return spec, result, findings.result_findings(spec, result, product, run_date, accounts)

    # Checks are independent Spark jobs; submitting several at once keeps the cluster
    # busy while each small job waits on its stages.
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        done = list(pool.map(run_one, others))
    rows = [r for _, _, batch in done for r in batch]
    if rules:
        counts = counts_of_rules(summaries["accounts"], list(rules))
        for name, spec in rules.items():
            outcome = rule_outcome(spec.rule, counts[name])
            rows += findings.rows_findings(spec, [outcome], [k for k in outcome if k != "fired"], product, run_date)
    results = {spec.check_id: result for spec, result, _ in done if spec.shape in ("rows", "group", "info")}
    return Outcome(spark.createDataFrame(rows, findings.FINDINGS_SCHEMA), results, summaries)


def with_impact(spec: findings.CheckSpec, impacts: Mapping[str, str] | None) -> findings.CheckSpec:
    """The check with its impact replaced when ``impacts`` names it."""
    if not impacts or spec.check_id not in impacts:
        return spec
    impact = impacts[spec.check_id]
    if impact not in IMPACTS:
        raise ValueError(f"unknown impact {impact!r} for {spec.check_id}; use one of {IMPACTS}")
    return dataclasses.replace(spec, impact=impact)


def validate(panel: DataFrame, dictionary: dict[str, Variable], product: str, product_type: str = "term",
             categories: Iterable[str] = registry.CATEGORIES, run_date: dt.date | None = None,
             enable: Iterable[str] = (), all_checks: bool = False, parallelism: int = 8) -> DataFrame:
    """Findings of every enabled check of ``categories`` that the panel's columns allow.

    Gated checks that ship switched off run when named in ``enable`` or when
    ``all_checks`` is set.  Up to ``parallelism`` checks run as concurrent jobs.
    """
    return validate_with_results(panel, dictionary, product, product_type, categories, run_date, enable,
                                 all_checks, parallelism).findings


def category_findings(spark: SparkSession, data_dir: str, categories: Iterable[str], product: str = "TL01",
                      all_checks: bool = True) -> DataFrame:
    """One category call on a product's loaded panel; gated checks run too unless told otherwise."""
    prod = read_product(spark, data_dir, product)
    dictionary = read_dictionary(spark, data_dir)
    panel = load_panel(spark, data_dir, product, dictionary=dictionary)
    return validate(panel, dictionary, product, prod.product_type, categories, all_checks=all_checks)


def external_findings(spark: SparkSession, data_dir: str, product: str, run_date: dt.date) -> DataFrame:
    """Attestation findings of one product, in the findings schema."""
    open_items = findings.attestation_findings(read_table(spark, data_dir, "attestations"),
                                               read_table(spark, data_dir, "products"))
    return findings.attestations_as_findings(open_items, product, run_date)


def finalize(all_findings: DataFrame, dictionary_df: DataFrame) -> DataFrame:
    """Tag downstream uses, order for the report and attach display names."""
    tagged = findings.tag_downstream(all_findings.drop("downstream"), dictionary_df)
    ordered = findings.order_findings(tagged)
    named = findings.display_names(ordered, dictionary_df)
    return named.select("position", *findings.FINDINGS_SCHEMA.fieldNames(), "display_variable")


def run_findings(spark: SparkSession, data_dir: str, product: str, run_date: dt.date | None = None,
                 enable: Iterable[str] = (), impacts: Mapping[str, str] | None = None
                 ) -> tuple[DataFrame, DataFrame, dict[str, Variable]]:
    """The panel and the final findings of a product's full run (before anything is written)."""
    panel, final, dictionary, _ = _run(spark, data_dir, product, run_date, enable, impacts)
    return panel, final, dictionary


def _run(spark: SparkSession, data_dir: str, product: str, run_date: dt.date | None, enable: Iterable[str],
         impacts: Mapping[str, str] | None = None, with_cases: bool = False) -> tuple[DataFrame, DataFrame, dict[str, Variable], Outcome]:
    run_date = run_date or dt.date.today()
    prod = read_product(spark, data_dir, product)
    dictionary = read_dictionary(spark, data_dir)
    panel = load_panel(spark, data_dir, product, dictionary=dictionary)
    own = validate_with_results(panel, dictionary, product, prod.product_type, run_date=run_date, enable=enable, impacts=impacts, with_cases=with_cases)
    merged = own.findings.unionByName(external_findings(spark, data_dir, product, run_date))
    return panel, finalize(merged, findings.dictionary_frame(spark, dictionary)), dictionary, own


def high_impact_examples(issues: DataFrame, examples: DataFrame, n: int = 20) -> DataFrame:
    """Up to ``n`` example rows for each High issue that has examples."""
    high = issues.filter(F.col("impact") == "High").select("check_id", "variable").distinct()
    return examples.join(F.broadcast(high), ["check_id", "variable"], "left_semi").filter(F.col("rank") <= n)


def run_high_impact_examples(spark: SparkSession, data_dir: str, product: str,
                             impacts: Mapping[str, str] | None = None, n: int = 20) -> DataFrame:
    """Example rows of a product's High issues, as its full run would report them.

    Only row rules that give examples can contribute rows, so only those checks
    (with the run's gates and any impact overrides) are evaluated, in one fused
    pass, instead of the whole run.
    """
    prod = read_product(spark, data_dir, product)
    dictionary = read_dictionary(spark, data_dir)
    panel = load_panel(spark, data_dir, product, dictionary=dictionary)
    own = validate_with_results(panel, dictionary, product, prod.product_type, impacts=impacts, checks=evidence.EXAMPLE_CHECKS)
    issues = findings.issue_log(finalize(own.findings, findings.dictionary_frame(spark, dictionary)))
    return high_impact_examples(issues, evidence.example_rows(panel, dictionary), n)


def flat_columns(df: DataFrame) -> DataFrame:
    """The table with text in place of nested values: lists joined with ", ", maps and structs as JSON."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            out.append(F.array_join(F.col(f.name).cast("array<string>"), ", ").alias(f.name))
        elif isinstance(f.dataType, (T.MapType, T.StructType)):
            out.append(F.to_json(f.name).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def write_results(tables: dict[str, DataFrame], out_dir: str, fmt: str = "parquet", product: str | None = None) -> DataFrame:
    """Write each table partitioned by product; returns (table, path, rows) as read back.

    Products share the tables: with ``product``, only its partition is replaced, also by an
    empty result; without it, the partitions of the products in each table are.  ``fmt`` is
    ``parquet`` or ``csv``; CSV files have a header row and carry nested values as text
    (see ``flat_columns``).
    """
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"unsupported result format {fmt!r}; use parquet or csv")
    spark = next(iter(tables.values())).sparkSession
    written = []
    for name, df in tables.items():
        path = os.path.join(out_dir, name)
        rows = flat_columns(df) if fmt == "csv" else df
        if product is None:
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("header", True).partitionBy("product").format(fmt).save(path)
            back = read_results(spark, path, df, fmt)
        else:
            own = os.path.join(path, f"product={product}")
            rows.drop("product").write.mode("overwrite").option("header", True).format(fmt).save(own)
            back = read_results(spark, path, df, fmt).filter(F.col("product") == product)
        written.append((name, path, back.count()))
    return spark.createDataFrame(written, "table string, path string, rows bigint")


def read_results(spark: SparkSession, path: str, like: DataFrame, fmt: str = "parquet") -> DataFrame:
    """A written table with the columns of ``like``, which an empty table needs to be read at all."""
    schema = (flat_columns(like) if fmt == "csv" else like).schema
    parts = [f for f in schema if f.name != "product"] + [f for f in schema if f.name == "product"]
    return spark.read.schema(T.StructType(parts)).option("header", True).format(fmt).load(path)


def validation_run(spark: SparkSession, data_dir: str, product: str, out_dir: str | None = None,
                   run_date: dt.date | None = None, fmt: str = "parquet") -> DataFrame:
    """Full validation of one product, written under ``out_dir``; returns the written findings in order.

    The evidence tables are built from the summaries that the checks left.  With
    ``fmt="csv"`` the tables are written as CSV and the findings are returned
    as computed (CSV keeps no types to read them back with).
    """
    out_dir = out_dir or run_dir(spark, f"validation-{product}")
    prod = read_product(spark, data_dir, product)
    panel, final, dictionary, own = _run(spark, data_dir, product, run_date, (), with_cases=True)
    final = spark.createDataFrame(final.collect(), final.schema)
    issues = findings.issue_log(final)
    tables = {
        "findings": final,
        "issues": issues,
        "summary": findings.issue_summary(issues).withColumn("product", F.lit(product)),
        "metrics": evidence.metric_series(panel, dictionary, product, prod.product_type, own.results, own.summaries),
        "examples": evidence.example_rows(panel, dictionary, outliers=own.results.get("DQ4"), accounts=own.summaries["accounts"]).withColumn("product", F.lit(product)),
        "cases": evidence.case_histories(panel, dictionary, own.summaries).withColumn("product", F.lit(product)),
    }
    write_results(tables, out_dir, fmt, product)
    if fmt == "csv":
        return final.orderBy("position")
    found = read_results(spark, os.path.join(out_dir, "findings"), final).filter(F.col("product") == product)
    return found.select(*final.columns).orderBy("position")
