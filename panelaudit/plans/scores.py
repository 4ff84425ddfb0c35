"""Score alignment: how well each score ranks the forward default flag, and how stable it is.

For each score column the population is the functional rows (``grp1 = 0``),
restricted by months on book: origination scores are judged on young accounts
(``mos_bk < cutoff``), behaviour scores on seasoned ones (``mos_bk >= cutoff``).
*Valid* rows have both a score and a target.  A score with fewer than
``min_valid`` valid rows is skipped by every check.

Rows are counted once by score value, month and target (``score_counts``); segment
edges, default rates, drift and crossings all follow from that table.  A run computes
it once and hands it to the checks in place of the panel.

Segments are quantile bins with interpolated edges: ``k = min(n, max(3,
distinct // 5))`` edges at ``i/k``, repeated edges kept once, right-closed bins
with the lowest score in bin 0, so equal scores always share a bin (unlike
``ntile``).  The edges are one small array per score column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelaudit.functions.columns import ratio, truthy
from panelaudit.operators.profiles import series_zscores
from panelaudit.operators.quantiles import percentiles_of_cells
from panelaudit.operators.running import running_totals
from panelaudit.sources.storage import written

SCORES = ("sc_orig", "sc_curr")
ORIGINATION_SCORE = "sc_orig"
TARGET = "grp2"
MONTH = "rpt_mth"
KEY = "eid"
COUNT = "score_rows"


@dataclass(frozen=True)
class ScorePlan:
    """Per-score facts read from the data that decide the segmentation."""

    name: str
    valid: int
    distinct: int

    def bins(self, max_bins: int = 10) -> int:
        return min(max_bins, max(3, self.distinct // 5))


def score_population(panel: DataFrame, scores=SCORES, cutoff: float = 6, target: str = TARGET) -> DataFrame:
    """Long frame of population rows: score_name, eid, rpt_mth, score, target, valid."""
    entries = []
    for s in scores:
        if s not in panel.columns:
            continue
        pop = truthy(F.col("grp1") == 0)
        if "mos_bk" in panel.columns:
            age = F.col("mos_bk") < cutoff if s == ORIGINATION_SCORE else F.col("mos_bk") >= cutoff
            pop = pop & truthy(age)
        entries.append(F.when(pop, F.struct(F.lit(s).alias("score_name"), F.col(s).cast("double").alias("score"))))
    if not entries:
        raise ValueError("panel has no score column")
    long = panel.select(KEY, MONTH, F.col(target).cast("double").alias("target"), F.explode(F.array(*entries)).alias("_s"))
    return long.filter(F.col("_s").isNotNull()).select(
        "_s.score_name", KEY, MONTH, "_s.score", "target", (F.col("_s.score").isNotNull() & F.col("target").isNotNull()).alias("valid"))


def score_counts(panel: DataFrame) -> DataFrame:
    """Population rows counted by score_name, month, score, target and valid."""
    if COUNT in panel.columns:
        return panel
    return score_population(panel).groupBy("score_name", F.col(MONTH).alias("month"), "score", "target", "valid").agg(F.count(F.lit(1)).alias(COUNT))


def score_plans(counts: DataFrame, min_valid: int = 100) -> dict[str, ScorePlan]:
    """Valid and distinct counts per score (one small row per score column); scores under ``min_valid`` are left out."""
    rows = counts.filter("valid").groupBy("score_name").agg(F.sum(COUNT).alias("valid"), F.count_distinct("score").alias("distinct")).collect()
    return {r["score_name"]: ScorePlan(r["score_name"], r["valid"], r["distinct"]) for r in rows if r["valid"] >= min_valid}


def _planned(counts: DataFrame, plans: dict[str, ScorePlan], valid: bool = True) -> DataFrame:
    """The (valid) counts of the planned scores."""
    kept = F.col("score_name").isin(list(plans) or [""])
    return counts.filter(kept & F.col("valid") if valid else kept)


def segment_edges(counts: DataFrame, plans: dict[str, ScorePlan], max_bins: int) -> dict[str, list[float]]:
    """Distinct ``i/k`` quantiles of each planned score's valid values."""
    edges = {}
    for s, plan in plans.items():
        values = counts.filter(F.col("valid") & (F.col("score_name") == s)).groupBy("score").agg(F.sum(COUNT).alias("c"))
        cells = values.select(F.lit(plan.valid).alias("n"), "c", F.col("score").alias("_lo"), F.col("score").alias("_hi"))
        k = plan.bins(max_bins)
        found = percentiles_of_cells(cells, [], [i / k for i in range(k + 1)], [f"q{i}" for i in range(k + 1)], plan.distinct).first()
        edges[s] = list(dict.fromkeys(found[1:]))
    return edges


def assign_segments(scored: DataFrame, edges: dict[str, list[float]]) -> DataFrame:
    """Rows with ``score_name`` and ``score``, and their quantile ``segment`` (0-based)."""
    arrays = F.create_map(*[x for s, found in edges.items() for x in (F.lit(s), F.array(*map(F.lit, found)))]) if edges else None
    below = F.size(F.filter(arrays[F.col("score_name")], lambda e: e < F.col("score"))) if edges else F.lit(0)
    return scored.withColumn("segment", F.greatest(below - 1, F.lit(0)).cast("int"))


def score_segments(panel: DataFrame, min_valid: int = 100) -> DataFrame:
    """Each valid scored functional row with its quantile segment (up to 10 bins)."""
    counts = score_counts(panel)
    plans = score_plans(counts, min_valid)
    return assign_segments(_planned(score_population(panel), plans), segment_edges(counts, plans, 10)).select(
        "score_name", KEY, MONTH, "score", "target", "segment")


def segment_counts(panel: DataFrame, min_valid: int = 100, max_bins: int = 5) -> DataFrame:
    """The valid counts with their segment, with at most ``max_bins`` of them."""
    counts = score_counts(panel)
    plans = score_plans(counts, min_valid)
    return assign_segments(_planned(counts, plans), segment_edges(counts, plans, max_bins))


def _rate() -> F.Column:
    return ratio(F.sum(F.col("target") * F.col(COUNT)), F.sum(COUNT))


def score_monotonicity(panel: DataFrame, tolerance: int = 1) -> DataFrame:
    """Default rate per segment and the count of reversals against the overall direction."""
    rates = segment_counts(panel, max_bins=10).groupBy("score_name", "segment").agg(F.sum(COUNT).alias("rows"), _rate().alias("rate"))
    w = Window.partitionBy("score_name").orderBy("segment")
    w_all = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    stepped = (rates.withColumn("_first", F.first("rate").over(w_all))
               .withColumn("_last", F.last("rate").over(w_all))
               .withColumn("_prev", F.lag("rate").over(w)))
    ascending = F.col("_last") > F.col("_first")
    against = F.when(ascending, F.col("rate") < F.col("_prev")).otherwise(F.col("rate") > F.col("_prev"))
    stepped = stepped.withColumn("_against", truthy(against).cast("int"))
    w_s = Window.partitionBy("score_name")
    out = (stepped.withColumn("direction", F.when(ascending, F.lit("ascending")).otherwise(F.lit("descending")))
           .withColumn("violations", F.sum("_against").over(w_s).cast("bigint")))
    return out.select("score_name", "segment", "rows", "rate", "direction", "violations",
                      (F.col("violations") > tolerance).alias("fired"))


def _month_by_segment(segments: DataFrame) -> DataFrame:
    """score_name, segment, month, rate for every present segment x present month of a score; empty cells have no rate."""
    cells = segments.filter(F.col("month").isNotNull()).groupBy("score_name", "segment", "month").agg(_rate().alias("rate"))
    grid = cells.groupBy("score_name").agg(F.collect_set("segment").alias("_s"), F.collect_set("month").alias("_m"))
    grid = grid.select("score_name", "_m", F.explode("_s").alias("segment")).select("score_name", "segment", F.explode("_m").alias("month"))
    return grid.join(cells, ["score_name", "segment", "month"], "left")


def score_heatmap(panel: DataFrame, min_valid: int = 100) -> DataFrame:
    """Default rate by coarse segment and month; empty cells are 0."""
    cells = _month_by_segment(segment_counts(panel, min_valid + 1))
    return cells.select("score_name", "segment", "month", F.coalesce("rate", F.lit(0.0)).alias("rate"))


def score_extremes(panel: DataFrame) -> DataFrame:
    """Scores of exactly zero or above one thousand among valid rows."""
    counts = score_counts(panel)

    def rows(condition: F.Column) -> F.Column:
        return F.sum(F.when(condition, F.col(COUNT)).otherwise(0))

    agg = _planned(counts, score_plans(counts)).groupBy("score_name").agg(
        F.sum(COUNT).alias("valid"), rows(F.col("score") == 0).alias("zeros"), rows(F.col("score") > 1000).alias("over"))
    return agg.select("score_name", "valid", "zeros", ratio("zeros", "valid").alias("zero_rate"),
                      "over", ratio("over", "valid").alias("over_rate"),
                      ((F.col("zeros") > 0) | (F.col("over") > 0)).alias("fired"))


def score_missing(panel: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Null score rate within each score's population, per month and overall (month null)."""
    counts = score_counts(panel)
    agg = _planned(counts, score_plans(counts), valid=False).rollup("score_name", "month").agg(
        ratio(F.coalesce(F.sum(F.when(F.col("score").isNull(), F.col(COUNT))), F.lit(0)), F.sum(COUNT)).alias("rate"),
        F.grouping("score_name").alias("_gs"), F.grouping("month").alias("_gm"))
    agg = agg.filter((F.col("_gs") == 0) & ((F.col("_gm") == 1) | F.col("month").isNotNull()))
    w = Window.partitionBy("score_name")
    overall = F.max(F.when(F.col("_gm") == 1, F.col("rate"))).over(w)
    return agg.select("score_name", "month", "rate", truthy(overall > threshold).alias("issue"))


def score_drift(panel: DataFrame, z: float = 2.5, min_months: int = 4) -> DataFrame:
    """Monthly mean score with its z-score among the monthly means."""
    counts = score_counts(panel)
    monthly = _planned(counts, score_plans(counts)).filter(F.col("month").isNotNull()).groupBy("score_name", "month").agg(
        ratio(F.sum(F.col("score") * F.col(COUNT)), F.sum(COUNT)).alias("mean"))
    scored = series_zscores(monthly, "mean", by=["score_name"], min_points=min_months)
    return scored.select("score_name", "month", "mean", "z", truthy(F.abs("z") > z).alias("fired"))


def segment_default_trend(panel: DataFrame, min_valid: int = 200, min_months: int = 3,
                          min_segments: int = 2) -> DataFrame:
    """Monthly default rate per coarse segment, labelled by the segment's observed score range."""
    segments = segment_counts(panel, min_valid + 1)
    labels = segments.groupBy("score_name", "segment").agg(
        F.concat(F.floor(F.min("score")).cast("bigint").cast("string"), F.lit("-"),
                 F.floor(F.max("score")).cast("bigint").cast("string")).alias("label"))
    w = Window.partitionBy("score_name")
    out = (_month_by_segment(segments).join(labels, ["score_name", "segment"])
           .withColumn("_months", F.size(F.collect_set("month").over(w)))
           .withColumn("_segments", F.size(F.collect_set("segment").over(w))))
    out = out.filter((F.col("_months") >= min_months) & (F.col("_segments") >= min_segments))
    return out.select("score_name", "segment", "label", "month", "rate")


def segment_crossings(panel: DataFrame) -> DataFrame:
    """How often each pair of coarse segments swaps order in monthly default rate."""
    trend = segment_default_trend(panel).filter(F.col("rate").isNotNull())
    low = trend.select("score_name", "month", F.col("segment").alias("low"), F.col("rate").alias("_low"))
    high = trend.select("score_name", "month", F.col("segment").alias("high"), F.col("rate").alias("_high"))
    signs = low.join(high, ["score_name", "month"]).filter("low < high").withColumn("sign", F.signum(F.col("_low") - F.col("_high")))
    w = Window.partitionBy("score_name", "low", "high").orderBy("month")
    flips = signs.withColumn("_flip", truthy(F.col("sign") != F.lag("sign").over(w)).cast("int"))
    per_pair = flips.groupBy("score_name", "low", "high").agg(
        F.count(F.lit(1)).alias("months"), F.sum("_flip").cast("bigint").alias("crossings"))
    w_s = Window.partitionBy("score_name")
    w_rank = Window.partitionBy("score_name").orderBy(F.col("crossings").desc(), "low", "high")
    return per_pair.select("score_name", "low", "high", "months", "crossings",
                           F.sum("crossings").over(w_s).cast("bigint").alias("total"),
                           (F.row_number().over(w_rank) == 1).alias("worst"))


def score_discrimination(panel: DataFrame) -> DataFrame:
    """How well each score separates later defaulters from the rest, by month and overall (month null).

    Rows are counted per score value first; the area under the curve and the largest gap
    between the two distributions follow from running totals over those values.
    """
    values = score_counts(panel)
    overall = F.lit(None).cast("date")
    months = F.when(F.col("month").isNull(), F.array(overall)).otherwise(F.array("month", overall))
    counts = _planned(values, score_plans(values)).withColumn("month", F.explode(months)).groupBy("score_name", "month", "score").agg(
        *[F.sum(F.when(F.col("target") == value, F.col(COUNT)).otherwise(0)).alias(name) for name, value in (("bads", 1), ("goods", 0))])
    running = running_totals(counts, ["score_name", "month"], "score", ["bads", "goods"])
    bad_share, good_share = ratio("bads", "bads_total"), ratio("goods", "goods_total")
    good_above = ratio(F.col("goods_total") - F.col("goods_so_far"), F.col("goods_total"))
    gap = F.abs(ratio("bads_so_far", "bads_total") - ratio("goods_so_far", "goods_total"))
    return running.groupBy("score_name", "month").agg(
        F.sum("bads").alias("bads"), F.sum("goods").alias("goods"),
        F.sum(bad_share * (good_above + good_share / 2)).alias("auc"), F.max(gap).alias("ks")).select(
        "score_name", "month", "bads", "goods", "auc", (2 * F.col("auc") - 1).alias("gini"), "ks")


def score_calibration(panel: DataFrame) -> DataFrame:
    """Default probability of each score value, never rising with the score.

    An isotonic fit of the targets, weighted by rows: neighbouring scores whose default
    rates rise are pooled.  Spark pools ranges of scores in parallel; only the pools meet.
    """
    counts = score_counts(panel)
    valid = _planned(counts, score_plans(counts)).filter(F.col("target").isin(0.0, 1.0))
    values = written(valid.groupBy("score_name", "score").agg(
        F.sum(COUNT).alias("rows"), F.sum(F.when(F.col("target") == 1, F.col(COUNT)).otherwise(0)).alias("bads")), "score-values")
    values = values.withColumn("rate", ratio("bads", "rows")).withColumn("weight", F.col("rows").cast("double"))
    out = values.filter("false").withColumn("pd", F.lit(0.0))
    fit = IsotonicRegression(isotonic=False, featuresCol="score", labelCol="rate", weightCol="weight", predictionCol="pd")
    for row in values.select("score_name").distinct().collect():  # one per score column
        own = values.filter(F.col("score_name") == row["score_name"])
        out = out.unionByName(fit.fit(own).transform(own))
    return out.select("score_name", "score", "rows", "bads", F.abs("pd").alias("pd"))  # a fit of zeros gives -0.0
