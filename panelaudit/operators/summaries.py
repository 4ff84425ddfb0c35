"""Summaries of a panel that many checks share: by month, by account, and by account and month.

A check asks for the summary it needs (``monthly``, ``by_account``, ``account_months``)
with the columns it reads, and gets one partial aggregate over the panel.  A full run
computes each summary once with all columns and hands it to the checks in place of the
panel; the same functions then return it as it is.  So a check gives the same result
either way, and a run reads the panel once per summary instead of once per check.

All measures can be merged: counts, sums, extremes and latest values.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelaudit.functions.columns import truthy
from panelaudit.operators.quantiles import exact_median
from panelaudit.operators.rules import RowRule

KEY = "eid"
MONTH = "rpt_mth"
ROWS = "_month_rows"
ACCOUNT_ROWS = "_account_rows"
OPEN_ROWS = "open_rows"

# Monthly measures over some rows only: name -> (columns read, SQL).
SOME_ROWS = {
    "functional_rows": (("grp1",), "count_if(grp1 = 0)"),
    "functional_n_grp2": (("grp1", "grp2"), "count(CASE WHEN grp1 = 0 THEN grp2 END)"),
    "functional_sum_grp2": (("grp1", "grp2"), "sum(CASE WHEN grp1 = 0 THEN CAST(grp2 AS DOUBLE) END)"),
    "functional_n_new_evt": (("grp1", "new_evt"), "count(CASE WHEN grp1 = 0 THEN new_evt END)"),
    "functional_sum_new_evt": (("grp1", "new_evt"), "sum(CASE WHEN grp1 = 0 THEN CAST(new_evt AS DOUBLE) END)"),
    "zero_ann_rate": (("ann_rate",), "count_if(ann_rate = 0)"),
    "negative_mos_bk": (("mos_bk",), "count_if(mos_bk < 0)"),
    "positive_n_face_val": (("face_val",), "count_if(face_val > 0)"),
    "positive_sum_face_val": (("face_val",), "sum(CASE WHEN face_val > 0 THEN face_val END)"),
    "known_n_mos_to_evt": (("mos_to_evt",), "count_if(mos_to_evt >= 0)"),
    "known_sum_mos_to_evt": (("mos_to_evt",), "sum(CASE WHEN mos_to_evt >= 0 THEN mos_to_evt END)"),
}
# Variables with a monthly median, and which of their values count.
MEDIANS = {"cur_amt": "cur_amt IS NOT NULL", "ann_rate": "ann_rate IS NOT NULL", "face_val": "face_val > 0", "mos_to_evt": "mos_to_evt >= 0"}

LAST_COLUMNS = ("past_d", "cur_amt", "sc_orig", "sc_curr", "fl_close", "fl_wo", "fl_evt", "grp1")
# Measures of an account's history: name -> (columns read, SQL).
ACCOUNT_MEASURES = {
    "last_month": ((MONTH,), "max(rpt_mth)"),
    "events": (("new_evt",), "count_if(new_evt = 1)"),
    "first_event": (("new_evt", MONTH), "min(CASE WHEN new_evt = 1 THEN rpt_mth END)"),
    "last_event": (("new_evt", MONTH), "max(CASE WHEN new_evt = 1 THEN rpt_mth END)"),
    "first_close": (("fl_close", MONTH), "min(CASE WHEN fl_close = 1 THEN rpt_mth END)"),
    "first_chargeoff": (("fl_wo", MONTH), "min(CASE WHEN fl_wo = 1 THEN rpt_mth END)"),
    "first_default": (("fl_evt", MONTH), "min(CASE WHEN fl_evt = 1 THEN rpt_mth END)"),
    "lo_face_val": (("face_val",), "min(face_val)"),
    "hi_face_val": (("face_val",), "max(face_val)"),
    "lo_init_amt": (("init_amt",), "min(init_amt)"),
    "hi_init_amt": (("init_amt",), "max(init_amt)"),
    "first_maturity": (("dt_end",), "min(dt_end)"),
    "last_maturity": (("dt_end",), "max(dt_end)"),
    "maturities": (("dt_end",), "count(DISTINCT dt_end)"),
    "restructured": (("fl_restr",), "count_if(fl_restr = 1)"),
    "no_time_to_default": (("mos_to_evt",), "count_if(mos_to_evt IS NULL)"),
}
# Kept in a summary of their own: counting distinct dates moves all other measures of the same aggregate twice.
MATURITY_MEASURES = ("first_maturity", "last_maturity", "maturities", "restructured")


def is_monthly(panel: DataFrame) -> bool:
    return ROWS in panel.columns


def panel_columns(panel: DataFrame) -> list[str]:
    """The panel's columns, also when only its monthly summary is at hand."""
    return [c[2:] for c in panel.columns if c.startswith("n_")] if is_monthly(panel) else panel.columns


def monthly(panel: DataFrame, columns: Iterable[str] = (), measures: Iterable[str] = (), minima: Mapping[str, float] | None = None,
            levels: bool = False) -> DataFrame:
    """One row per ``month`` (also the missing one): rows, and values (``n_``) and sums (``sum_``) of each column.

    ``measures`` names entries of ``SOME_ROWS``; ``minima`` adds ``low_<column>``, the
    values below a minimum.  With ``levels`` there is one row per month and ``level``.
    """
    if is_monthly(panel):
        return panel
    kinds = {f.name: f.dataType for f in panel.schema}
    wanted = [f"count(1) AS {ROWS}"]
    for c in columns:
        wanted.append(f"count(`{c}`) AS `n_{c}`")
        if isinstance(kinds[c], (T.NumericType, T.BooleanType)):
            wanted.append(f"sum(CAST(`{c}` AS DOUBLE)) AS `sum_{c}`")
    wanted += [f"{SOME_ROWS[m][1]} AS {m}" for m in measures]
    wanted += [f"count_if(`{c}` < {float(least)!r}) AS `low_{c}`" for c, least in (minima or {}).items()]
    keys = [F.col(MONTH).alias("month")] if MONTH in kinds else [F.lit(None).cast("date").alias("month")]
    keys += [(F.col("grp1") if "grp1" in kinds else F.lit(None)).cast("double").alias("level")] if levels else []
    return panel.groupBy(*keys).agg(*map(F.expr, wanted))


def dated(months: DataFrame) -> DataFrame:
    return months.filter(F.col("month").isNotNull())


def merged(summary: DataFrame, *keys: str) -> DataFrame:
    """The summary's measures over coarser ``keys``; without keys, one row for the whole panel."""
    added = [F.coalesce(F.sum(f.name), F.lit(0)).alias(f.name) if isinstance(f.dataType, T.LongType) else F.sum(f.name).alias(f.name)
             for f in summary.schema if f.name not in ("month", "level") and not f.name.startswith("median_")]
    return summary.groupBy(*keys).agg(*added)


def month_summary(panel: DataFrame, minima: Mapping[str, float]) -> tuple[DataFrame, DataFrame]:
    """The monthly summary of all columns and its form by performance level, as small local tables.

    One pass over the panel gives all measures, another quantile search all medians.
    """
    spark, columns = panel.sparkSession, set(panel.columns)
    measures = [m for m, (needs, _) in SOME_ROWS.items() if columns >= set(needs)]
    levels = monthly(panel, panel.columns, measures, minima, levels=True)
    levels = spark.createDataFrame(levels.toArrow())  # months x levels
    months = merged(levels, "month")
    variables = [c for c in MEDIANS if c in columns]
    if variables and MONTH in columns:
        values = F.array(*[F.struct(F.lit(c).alias("variable"), F.expr(f"CASE WHEN {MEDIANS[c]} THEN CAST(`{c}` AS DOUBLE) END").alias("x")) for c in variables])
        long = panel.filter(F.col(MONTH).isNotNull()).select(F.col(MONTH).alias("month"), F.inline(values))
        medians = exact_median(long, ["month", "variable"], "x").groupBy("month").agg(
            *[F.max(F.when(F.col("variable") == c, F.col("median"))).alias(f"median_{c}") for c in variables])
        months = months.join(medians, "month", "left")
    return spark.createDataFrame(months.toArrow()), levels


def monthly_median(panel: DataFrame, column: str) -> DataFrame:
    """``month`` and the exact ``median`` of the column's values that count."""
    if is_monthly(panel):
        return dated(panel).select("month", F.col(f"median_{column}").alias("median"))
    values = panel.filter(F.col(MONTH).isNotNull() & F.expr(MEDIANS[column])).select(F.col(MONTH).alias("month"), column)
    return exact_median(values, ["month"], column).select("month", "median")


def place(panel: DataFrame) -> F.Column:
    """Orders an account's dated rows by month, then load time; rows without a load time come first.

    A number is used where possible: Spark aggregates fixed-width values by hash, but sorts
    (and spills) all rows of a task when one of the values is a struct.
    """
    loaded = dict(panel.dtypes).get("load_ts")
    if loaded is None:
        return F.col(MONTH)
    if loaded != "timestamp":
        return F.struct(MONTH, "load_ts")
    # Microseconds have up to 19 digits, so 10^20 for each day keeps days apart.
    return F.expr(f"unix_date({MONTH}) * 100000000000000000000 + coalesce(unix_micros(load_ts), -10000000000000000000)")


def by_account(panel: DataFrame, measures: Iterable[str] = (), last: Iterable[str] = (), rules: Mapping[str, RowRule] | None = None) -> DataFrame:
    """One row per account: its rows, ``measures`` of its history and the ``last`` known values of columns.

    ``rules`` adds ``hits_<name>`` and ``scope_<name>``, the rows that break a rule and those it looks at.
    A hot account collapses inside each map task before the shuffle.
    """
    if ACCOUNT_ROWS in panel.columns:
        return panel
    wanted = [F.expr(f"{ACCOUNT_MEASURES[m][1]} AS {m}") for m in measures]
    if last := list(last):
        panel = panel.withColumn("_place", place(panel))
        wanted += [F.expr(f"max_by(`{c}`, CASE WHEN `{c}` IS NOT NULL AND {MONTH} IS NOT NULL THEN _place END) AS `last_{c}`") for c in last]
    for name, rule in (rules or {}).items():
        scope = truthy(rule.scope()) if rule.scope is not None else F.lit(True)
        wanted += [F.count_if(scope & truthy(rule.hit())).alias(f"hits_{name}"), F.count_if(scope).alias(f"scope_{name}")]
    return panel.groupBy(KEY).agg(F.count(F.lit(1)).alias(ACCOUNT_ROWS), *wanted)


def account_summary(panel: DataFrame, rules: Mapping[str, RowRule]) -> DataFrame:
    """The summary by account with every measure that the panel's columns allow, but those of maturities."""
    columns = set(panel.columns)
    return by_account(panel, [m for m, (needs, _) in ACCOUNT_MEASURES.items() if columns >= set(needs) and m not in MATURITY_MEASURES],
                      [c for c in LAST_COLUMNS if c in columns], rules)


def account_maturities(panel: DataFrame) -> DataFrame:
    """The summary by account of maturity dates and restructured rows."""
    columns = set(panel.columns)
    return by_account(panel, [m for m in MATURITY_MEASURES if columns >= set(ACCOUNT_MEASURES[m][0])])


def account_months(panel: DataFrame, terminal_flags: Iterable[str] = ("fl_close", "fl_wo", "fl_evt")) -> DataFrame:
    """One row per account and month (missing ones too) with ``open_rows``, the rows without a terminal flag."""
    if OPEN_ROWS in panel.columns:
        return panel
    ended = " OR ".join([f"coalesce({c} = 1, false)" for c in terminal_flags if c in panel.columns] or ["false"])
    return panel.groupBy(KEY, MONTH).agg(F.expr(f"count_if(NOT ({ended}))").alias(OPEN_ROWS))
