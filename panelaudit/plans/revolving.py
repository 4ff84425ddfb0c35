"""Checks run only for revolving (card) products: the credit limit and utilization."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelaudit.functions.columns import count_true, not_one, ratio, truthy
from panelaudit.operators.profiles import attach_totals, by_month
from panelaudit.operators.quantiles import exact_median, exact_percentiles
from panelaudit.operators.rules import RowRule, apply_rule
from panelaudit.operators.sequence import with_previous
from panelaudit.operators.summaries import panel_columns
from panelaudit.plans.consistency import null_share

KEY = "eid"
MONTH = "rpt_mth"
LIMIT = "max_lim"

# Right-closed utilization buckets: (upper edge, label); [0, 0.1] is the first, (1, inf) the last.
UTILIZATION_BUCKETS = (
    (0.1, "0.0-0.1"), (0.2, "0.1-0.2"), (0.3, "0.2-0.3"), (0.4, "0.3-0.4"), (0.5, "0.4-0.5"),
    (0.6, "0.5-0.6"), (0.7, "0.6-0.7"), (0.8, "0.7-0.8"), (0.9, "0.8-0.9"), (1.0, "0.9-1.0"),
)
OVER_LIMIT_BUCKET = "1.0+"


def limit_missing(panel: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Null rate of the credit limit, or one ``absent`` row when the panel has no limit column."""
    if LIMIT not in panel_columns(panel):
        return panel.sparkSession.createDataFrame(
            [(None, None, True, True)], "nulls bigint, rate double, fired boolean, absent boolean")
    return null_share(panel, LIMIT, threshold).withColumn("absent", F.lit(False))


LIMIT_NOT_POSITIVE = RowRule(lambda: F.col(LIMIT) <= 0)


def limit_not_positive(panel: DataFrame) -> DataFrame:
    """Rows whose credit limit is zero or negative."""
    return apply_rule(panel, LIMIT_NOT_POSITIVE)


def limit_extreme(panel: DataFrame, quantile: float = 0.999) -> DataFrame:
    """Rows strictly above the interpolated 99.9th percentile of the limit."""
    p = exact_percentiles(panel, [], LIMIT, [quantile], ["p999"])
    counted = attach_totals(panel.select(LIMIT), p.select("p999")).agg(
        F.first("p999", ignorenulls=True).alias("p999"),
        count_true(F.col(LIMIT) > F.col("p999")).alias("hits"),
        F.max(LIMIT).alias("max"),
    )
    return counted.select("p999", "hits", "max", (F.col("hits") > 0).alias("fired"))


def utilization_bucket(u):
    """Label of a non-negative utilization; null for negative or null values."""
    expr = F.when(u > 1.0, F.lit(OVER_LIMIT_BUCKET))
    for upper, label in reversed(UTILIZATION_BUCKETS):
        expr = F.when(u <= upper, F.lit(label)).otherwise(expr)
    return F.when(u >= 0, expr)


def utilization_distribution(panel: DataFrame) -> DataFrame:
    """Balance over limit on rows with a positive limit, in right-closed tenth buckets."""
    rows = panel.filter(F.col(LIMIT) > 0).select((F.col("cur_amt") / F.col(LIMIT)).alias("u"))
    buckets = (rows.filter(utilization_bucket(F.col("u")).isNotNull())
               .groupBy(utilization_bucket(F.col("u")).alias("bucket")).agg(F.count(F.lit(1)).alias("count")))
    stats = rows.agg(F.count(F.lit(1)).alias("_d"), count_true(F.col("u") > 1).alias("_over"),
                     count_true(F.col("u") <= 0).alias("_nonpos"), F.avg("u").alias("mean"))
    med = exact_median(rows, [], "u").select("median")
    med_one = med.unionByName(panel.sparkSession.createDataFrame([(None,)], "median double")).agg(
        F.max("median").alias("median"))
    out = attach_totals(attach_totals(buckets, stats), med_one)
    return out.select("bucket", "count", ratio("count", "_d").alias("share"),
                      ratio("_over", "_d").alias("over_share"), ratio("_nonpos", "_d").alias("nonpositive_share"),
                      "mean", "median")


def limit_changes(panel: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Dated rows with their limit and whether it ``jumped`` by more than ``threshold`` without a restructure flag."""
    if "jumped" in panel.columns:
        return panel
    dated = panel.filter(F.col(MONTH).isNotNull()).select(KEY, MONTH, "load_ts", LIMIT, "fl_restr")
    seq = with_previous(dated, [LIMIT], ignore_nulls=True)
    lim, prev = F.col(LIMIT), F.col(f"prev_{LIMIT}")
    jump = ((prev == 0) & (lim != 0)) | ((prev != 0) & (F.abs(lim - prev) / F.abs(prev) > threshold))
    return seq.select(KEY, MONTH, LIMIT, (lim.isNotNull() & not_one("fl_restr") & truthy(jump)).alias("jumped"))


def limit_jumps(panel: DataFrame) -> DataFrame:
    """Monthly count of limit jumps, with the monthly mean and median limit."""
    rows = limit_changes(panel)
    monthly = by_month(rows, F.count_if("jumped").alias("hits"), F.avg(LIMIT).alias("mean"))
    med = exact_median(rows.withColumnRenamed(MONTH, "month"), ["month"], LIMIT).select("month", "median")
    total = monthly.agg(F.coalesce(F.sum("hits"), F.lit(0)).cast("bigint").alias("total_hits"))
    out = attach_totals(monthly.join(med, "month", "left"), total)
    return out.select("month", "hits", "mean", "median", "total_hits")
