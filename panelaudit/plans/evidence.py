"""Evidence behind findings: example rows, case histories and the metric series behind charts.

* Example rows: the first ``n`` hit rows (in key order) of each row rule that
  gives examples.  All rules are tested in one pass; each row is expanded only
  into the rules it hits, and ``row_number() <= n`` per rule lets Spark keep a
  partial top-``n`` per rule before the shuffle, so no rule's hits gather in one
  task.
* Case histories: the whole history of the first (lowest) offending account of
  each check.  The offenders come from the summaries that the checks read; they are
  one small row per check and are broadcast into a single join with the panel.
* Metric series: the monthly and bucketed results of the informational checks
  as one long table.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelaudit.functions.columns import truthy
from panelaudit.operators import workout
from panelaudit.operators.rules import RowRule
from panelaudit.plans import consistency as C
from panelaudit.plans import data_quality as D
from panelaudit.plans import registry
from panelaudit.plans import revolving as R
from panelaudit.plans import scores as S
from panelaudit.plans import term as T
from panelaudit.plans import tracking as K
from panelaudit.sources.tables import Variable

KEY_ORDER = ("eid", "rpt_mth", "load_ts")

# Row rules that give a case, with the columns that show it; the first one is the checked variable.
ROW_CASES: dict[str, tuple[str, ...]] = {
    "DF2": ("past_d", "fl_wo", "fl_evt"),
    "DF9": ("past_c", "past_d"),
    "TE3": ("fl_close", "past_d", "cur_amt"),
    "TE6": ("fl_wo", "dt_start"),
    "LG1": ("cur_amt", "past_d", "fl_evt"),
    "LG2": ("cur_amt", "past_d", "fl_evt"),
    "LG3": ("cur_amt", "fl_evt", "rcv_amt"),
    "LG4": ("rcv_amt", "cur_amt", "fl_evt", "fl_wo"),
    "LG7": ("rcv_amt", "cur_amt", "fl_evt", "fl_wo"),
    "LG9": ("ann_rate", "cur_amt"),
    "NB2": ("fwd_amt", "cur_amt", "fl_evt"),
    "NB3": ("fwd_amt", "cur_amt", "new_evt", "fl_evt"),
    "NB4": ("fwd_amt", "cur_amt", "fl_evt"),
    "MD2": ("mos_to_evt", "fl_evt", "new_evt", "mos_bk"),
    "DO2": ("dt_start", "mos_bk"),
    "LV1": ("face_val", "cur_amt"),
    "BA2": ("init_amt", "face_val"),
    "TM2": ("dt_end", "dt_start", "tot_term"),
    "TM3": ("dt_end", "fl_close", "cur_amt", "rem_term"),
    "TM7": ("rem_term", "tot_term", "mos_bk", "dt_end"),
    "TM8": ("rem_term", "tot_term", "mos_bk"),
    "TM9": ("rem_term", "dt_end", "mos_bk"),
    "RV2": ("max_lim", "cur_amt"),
}
# Row rules that also list example rows (the others only give a case history).
EXAMPLE_CHECKS = ("DF2", "DF9", "TE3", "TE6", "LG1", "LG9", "NB2", "MD2", "DO2", "TM2", "TM3", "RV2")
# Conditions of checks that report more than the counts of a rule.
_OWN_RULES = {"LG4": C.NEGATIVE_RECOVERY, "NB3": C.DEFAULT_BALANCE_GAP}

# Account-level checks: check id -> (variable, offenders found in the summary that the check reads, case columns).
ACCOUNT_CASES: dict[str, tuple[str, Callable[[DataFrame], DataFrame], tuple[str, ...]]] = {
    "DF6": ("new_evt", C.repeat_defaults, ("fl_evt", "new_evt", "past_d", "grp1")),
    "TE1": ("fl_close", C.closure_reversal, ("fl_close", "past_d", "cur_amt")),
    "TE2": ("fl_wo", C.chargeoff_reversal, ("fl_wo", "fl_close", "past_d", "cur_amt")),
    "TE4": ("fl_wo", C.chargeoff_after_closure, ("fl_wo", "fl_close", "past_d", "cur_amt")),
    "LV2": ("face_val", C.loan_value_changes, ("face_val", "cur_amt")),
    "BA1": ("init_amt", C.booked_amount_changes, ("init_amt", "face_val")),
    "RS2": ("tot_term", C.unflagged_term_change, ("fl_restr", "tot_term", "dt_end")),
    "TM4": ("dt_end", T.maturity_changes, ("fl_restr", "tot_term", "dt_end")),
    "AT4": ("eid", lambda months: K.gaps_by_account(months).filter("gaps > 0"), ("rpt_mth", "fl_close", "fl_wo", "cur_amt")),
    "RV5": ("max_lim", lambda limits: R.limit_changes(limits).filter("jumped"), ("max_lim", "fl_restr", "cur_amt")),
}


def case_rules(panel: DataFrame, dictionary: dict[str, Variable]) -> dict[str, RowRule]:
    """The row rules with cases that the panel's columns allow; ``DQ2_<variable>`` for values below a minimum."""
    specs = {s.check_id: s for s in registry.CHECKS}
    rules = {c: _OWN_RULES.get(c) or specs[c].rule for c, shown in ROW_CASES.items() if {*shown, *specs[c].needs, "rpt_mth"} <= set(panel.columns)}
    minima = D.declared_minima(panel, dictionary)
    return rules | {f"DQ2_{c}": RowRule(lambda c=c, least=least: F.col(c) < least) for c, least in minima.items()}


def account_cases(panel: DataFrame) -> dict[str, tuple[str, Callable[[DataFrame], DataFrame], tuple[str, ...]]]:
    """The account-level checks with cases that the panel's columns allow."""
    return {c: case for c, case in ACCOUNT_CASES.items() if {case[0], *case[2]} <= set(panel.columns)}


def _labels(name: str) -> tuple[str, str, tuple[str, ...]]:
    """Check id, variable and case columns of a case rule."""
    check, _, variable = name.partition("_")
    return check, variable or ROW_CASES[check][0], (variable,) if variable else ROW_CASES[check]


def outlier_rules(outliers: DataFrame) -> dict[str, RowRule]:
    """A rule per variable with extreme values, from the limits that ``outliers_iqr`` computed."""
    limits = outliers.filter("fired").select("variable", "lower", "upper").collect()  # at most one row per variable
    return {f"DQ4_{v}": RowRule(lambda v=v, lo=lo, hi=hi: (F.col(v) < lo) | (F.col(v) > hi)) for v, lo, hi in limits}


def last_example_accounts(accounts: DataFrame, names: list[str], n: int) -> dict[str, int | None]:
    """Per rule, the last of the first ``n`` accounts that break it; its first ``n`` hit rows belong to these accounts."""
    broken = F.filter(F.array(*[F.when(F.col(f"hits_{name}") > 0, F.lit(name)) for name in names]), lambda x: x.isNotNull())
    first = accounts.select("eid", F.explode(broken).alias("rule")).withColumn("_rank", F.row_number().over(Window.partitionBy("rule").orderBy("eid")))
    return dict(first.filter(F.col("_rank") <= n).groupBy("rule").agg(F.max("eid")).collect())  # at most one row per rule


def example_rows(panel: DataFrame, dictionary: dict[str, Variable], n: int = 20, outliers: DataFrame | None = None,
                 accounts: DataFrame | None = None) -> DataFrame:
    """First ``n`` hit rows in key order for each check and variable that gives examples.

    Extreme values have examples when ``outliers`` brings the result of ``outliers_iqr``.
    ``accounts`` is a run's summary by account that counted the case rules; with it, only
    rows of each rule's first accounts are ranked instead of all its hits.
    """
    rules = {c: r for c, r in case_rules(panel, dictionary).items() if _labels(c)[0] in (*EXAMPLE_CHECKS, "DQ2")}
    last = last_example_accounts(accounts, list(rules), n) if accounts is not None and rules else {}
    rules |= outlier_rules(outliers) if outliers is not None else {}

    def hit(name: str, rule: RowRule) -> F.Column:
        found = truthy(rule.hit()) & (truthy(rule.scope()) if rule.scope is not None else F.lit(True))
        return F.coalesce(F.col("eid") <= last[name], F.lit(True)) & found if last.get(name) is not None else found

    tags = F.filter(F.array(*[
        F.when(hit(name, rule), F.struct(F.lit(_labels(name)[0]).alias("check_id"), F.lit(_labels(name)[1]).alias("variable")))
        for name, rule in rules.items()]), lambda x: x.isNotNull())
    hits = panel.select(F.explode(tags).alias("_rule"), *panel.columns).select("_rule.*", *panel.columns)
    order = [c for c in KEY_ORDER if c in panel.columns]
    w = Window.partitionBy("check_id", "variable").orderBy(*order)
    ranked = hits.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select("check_id", "variable", "rank", *panel.columns)


def case_histories(panel: DataFrame, dictionary: dict[str, Variable], summaries: dict[str, DataFrame] | None = None) -> DataFrame:
    """Whole history of the first offending account per check and variable.

    ``case_columns`` names the columns that show the case and ``display_columns`` the
    dictionary's names for them.  ``summaries`` are those of a run that counted the case
    rules by account; without them they are computed here.
    """
    spark, rules = panel.sparkSession, case_rules(panel, dictionary)
    checks = account_cases(panel)
    if summaries is None:
        summaries = registry.shared_summaries(panel, dictionary, checks, rules)
    lowest = summaries["accounts"].agg(*[F.min(F.when(F.col(f"hits_{name}") > 0, F.col("eid"))).alias(name) for name in rules]).first()
    cases = [(*_labels(name), lowest[name]) for name in rules]

    def first(check: str) -> tuple:
        variable, offenders, shown = checks[check]
        return check, variable, shown, offenders(summaries[registry.READS[check]]).agg(F.min("eid")).first()[0]

    with ThreadPoolExecutor(max_workers=8) as pool:
        cases += pool.map(first, [c for c in checks if registry.READS[c] in summaries])
    rows = [(check, variable, list(shown), [dictionary[c].display_name if c in dictionary else c for c in shown], eid)
            for check, variable, shown, eid in cases if eid is not None]
    # One row per check and variable, so it is broadcast.
    offenders = spark.createDataFrame(rows, "check_id string, variable string, case_columns array<string>, display_columns array<string>, eid long")
    return panel.join(F.broadcast(offenders), "eid").select("check_id", "variable", "case_columns", "display_columns", *panel.columns)


# --- metric series ---------------------------------------------------------------------

def to_metrics(result: DataFrame, check_id: str, variable: str | None = None, variable_col: str | None = None,
               bucket_col: str | None = None, month_col: str | None = "month") -> DataFrame:
    """Long form of a check result: check_id, variable, month, bucket, metric, value."""
    skip = {c for c in (variable_col, bucket_col, month_col) if c}
    numeric = [f.name for f in result.schema.fields if f.name not in skip
               and f.dataType.typeName() in ("double", "long", "integer", "float", "short", "byte", "boolean")]
    if not numeric:
        raise ValueError(f"{check_id} result has no measurements")
    var = F.col(variable_col).cast("string") if variable_col else F.lit(variable)
    month = F.col(month_col).cast("date") if month_col and month_col in result.columns else F.lit(None).cast("date")
    bucket = F.col(bucket_col).cast("string") if bucket_col else F.lit(None).cast("string")
    cells = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in numeric])
    return result.select(F.lit(check_id).alias("check_id"), var.alias("variable"), month.alias("month"),
                         bucket.alias("bucket"), F.explode(cells).alias("m")).select(
        "check_id", "variable", "month", "bucket", "m.metric", "m.value")


# Series behind the charts: check id, columns it needs, how to compute it, and how it reads as metrics
# (fixed variable, variable column, bucket column, month column).
METRIC_SERIES = (
    ("DQ3_TREND", {"rpt_mth"}, lambda p, d: D.record_count_trend(p), ("rpt_mth", None, None, "month")),
    ("DQ1_HEATMAP", {"rpt_mth"}, lambda p, d: D.missing_matrix(p, d), (None, "variable", None, "month")),
    ("AT2", {"rpt_mth"}, lambda p, d: K.attrition_trend(p), ("eid", None, None, "month")),
    ("AT9", {"rpt_mth"}, lambda p, d: K.exit_classification(p), ("eid", None, "class", None)),
    ("PL2", {"grp1"}, lambda p, d: C.level_mix(p), ("grp1", None, "level", "month")),
    ("DF7", {"grp1", "grp2", "new_evt"}, lambda p, d: C.default_rate_trend(p), ("grp2", None, None, "month")),
    ("DF1", {"past_d"}, lambda p, d: C.dpd_missing(p), ("past_d", None, None, "month")),
    ("TE7", {"fl_close"}, lambda p, d: C.closure_trend(p), ("fl_close", None, None, "month")),
    ("TE8", {"fl_wo"}, lambda p, d: C.chargeoff_trend(p), ("fl_wo", None, None, "month")),
    ("LG6", {"rcv_amt"}, lambda p, d: C.recovery_trend(p), ("rcv_amt", None, None, "month")),
    ("LG10", {"cur_amt"}, lambda p, d: C.balance_trend(p), ("cur_amt", None, None, "month")),
    ("LG11", {"ann_rate"}, lambda p, d: C.interest_trend(p), ("ann_rate", None, None, "month")),
    ("MD3", {"mos_to_evt"}, lambda p, d: C.time_to_default_trend(p), ("mos_to_evt", None, None, "month")),
    ("LV3", {"face_val"}, lambda p, d: C.loan_value_trend(p), ("face_val", None, None, "month")),
    ("RS1", {"fl_restr"}, lambda p, d: C.restructure_trend(p), ("fl_restr", None, None, "month")),
    ("LG12", {"new_evt", "rcv_amt"}, lambda p, d: workout.workout_recovery(p), ("rcv_amt", None, "cohort", None)),
    ("LG14", {"new_evt", "rcv_amt"}, lambda p, d: workout.recovery_pattern(p), ("rcv_amt", None, "cohort", None)),
    ("SA3", {"grp2"}, lambda p, d: S.score_heatmap(p), (None, "score_name", "segment", "month")),
    ("SA8", {"grp2"}, lambda p, d: S.segment_default_trend(p).drop("label"),
     (None, "score_name", "segment", "month")),
    ("SA1", {"grp2"}, lambda p, d: S.score_monotonicity(p), (None, "score_name", "segment", None)),
    ("SA5", {"grp2", "sc_orig"}, lambda p, d: S.score_missing(p).filter("score_name = 'sc_orig'"), (None, "score_name", None, "month")),
    ("SA6", {"grp2", "sc_curr"}, lambda p, d: S.score_missing(p).filter("score_name = 'sc_curr'"), (None, "score_name", None, "month")),
    ("SA7", {"grp2"}, lambda p, d: S.score_drift(p), (None, "score_name", None, "month")),
    ("LG13", {"new_evt", "rcv_amt", "cur_amt"}, lambda p, d: workout.workout_recovery_imputed(p), ("rcv_amt", None, "cohort", None)),
    ("RV5", {"max_lim"}, lambda p, d: R.limit_jumps(p), ("max_lim", None, None, "month")),
    ("TM5", {"tot_term"}, lambda p, d: T.term_distribution(p), ("tot_term", None, "bucket", None)),
    ("RV4", {"max_lim", "cur_amt"}, lambda p, d: R.utilization_distribution(p), ("max_lim", None, "bucket", None)),
)
_PRODUCT_ONLY = {"TM5": "term", "RV4": "revolving", "RV5": "revolving"}
# Series whose check reports only an overall row.
_MORE_THAN_CHECKED = ("SA5", "SA6", "RV5")


def metric_series(panel: DataFrame, dictionary: dict[str, Variable], product: str, product_type: str = "term",
                  precomputed: dict[str, DataFrame] | None = None, summaries: dict[str, DataFrame] | None = None,
                  parallelism: int = 8) -> DataFrame:
    """The series behind the charts of one product as one long metrics table.

    ``precomputed`` holds check results a run already has (by check id) and ``summaries``
    those that its checks read; the other series are computed concurrently.  Every series is a small table (one
    row per month, bucket or cohort) and is brought back as such.
    """
    spark = panel.sparkSession
    precomputed = {c: result for c, result in (precomputed or {}).items() if c not in _MORE_THAN_CHECKED}
    cols = set(panel.columns)
    wanted = [m for m in METRIC_SERIES if m[1] <= cols and _PRODUCT_ONLY.get(m[0], product_type) == product_type]
    if summaries is None:
        summaries = registry.shared_summaries(panel, dictionary, [m[0] for m in wanted if m[0] not in precomputed], {}, parallelism)

    def series(item):
        check_id, _, build, (variable, variable_col, bucket_col, month_col) = item
        result = precomputed.get(check_id)
        if result is None:
            result = build(summaries.get(registry.READS.get(check_id, "panel"), panel), dictionary)
        if check_id == "SA8" and "label" in result.columns:
            result = result.drop("label")
        long = to_metrics(result, check_id, variable, variable_col, bucket_col, month_col)
        return long.collect()

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        parts = list(pool.map(series, wanted))
    schema = "check_id string, variable string, month date, bucket string, metric string, value double"
    out = spark.createDataFrame([r for part in parts for r in part], schema)
    return out.select(F.lit(product).alias("product"), "*")
