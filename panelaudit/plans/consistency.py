"""Consistency checks on default, terminal-event, balance, recovery, origination and restructuring fields.

Each function takes the loaded panel ``P`` and returns its measurements, with a
``fired`` column where the check has a pass/fail outcome, so a clean panel still
yields a row to compare.  Predicates are null-safe: a comparison with a missing
value never counts as a hit.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelaudit.functions.columns import count_true, is_one, not_one, ratio, truthy
from panelaudit.operators.profiles import attach_totals, by_month, series_zscores
from panelaudit.operators.quantiles import exact_median
from panelaudit.operators.rules import RowRule, apply_rule, rule_counts
from panelaudit.operators.sequence import with_previous
from panelaudit.operators.summaries import ACCOUNT_ROWS, ROWS, by_account, dated, merged, monthly, monthly_median

KEY = "eid"
MONTH = "rpt_mth"
DATED_ROWS = "_dated_rows"
FLAGS = ("fl_close", "fl_wo")


def _dated(panel: DataFrame) -> DataFrame:
    return panel.filter(F.col(MONTH).isNotNull())


def null_share(panel: DataFrame, column: str, threshold: float) -> DataFrame:
    """nulls, rate over all rows, fired above ``threshold``."""
    nulls = merged(monthly(panel, [column])).select((F.col(ROWS) - F.col(f"n_{column}")).alias("nulls"), ROWS)
    return nulls.select("nulls", ratio("nulls", ROWS).alias("rate"), truthy(ratio("nulls", ROWS) > threshold).alias("fired"))


def histories(panel: DataFrame, columns: Iterable[str], known: Iterable[str] = ()) -> DataFrame:
    """Dated rows with the ``columns`` of the account's previous row, and its last ``known`` values."""
    columns, known = list(columns), list(known)
    kept = dict.fromkeys([KEY, MONTH, "load_ts", *columns, *known, *(["fl_restr"] if "fl_restr" in panel.columns else [])])
    return with_previous(_dated(panel).select(*kept), columns, known=known)


def transitions(panel: DataFrame, columns: Iterable[str] = ("fl_close", "fl_wo", "tot_term"), known: Iterable[str] = ()) -> DataFrame:
    """One row per account with a dated row: what changes between adjacent rows of its history.

    Flags have ``reversals_<flag>`` (1 on one row, 0 on the next) and ``first_reversal_<flag>``,
    other columns ``changes_<column>``.  ``known`` columns have ``growths_<column>``, rises above the
    last known value on rows not flagged restructured, and ``first_growth_<column>``.  A run
    computes this once and hands it to the checks in place of the panel.
    """
    if DATED_ROWS in panel.columns:
        return panel
    columns, known = [c for c in columns if c in panel.columns], list(known)
    measures = [F.max("fl_restr").alias("restructured")] if "fl_restr" in panel.columns else []
    for c in columns:
        if c in FLAGS:
            hit = truthy((F.col(c) == 0) & (F.col(f"prev_{c}") == 1))
            measures += [F.count_if(hit).alias(f"reversals_{c}"), F.min(F.when(hit, F.col(MONTH))).alias(f"first_reversal_{c}")]
        else:
            measures.append(F.count_if(truthy(F.col(c) != F.col(f"prev_{c}"))).alias(f"changes_{c}"))
    for c in known:
        hit = truthy(F.col(c) > F.col(f"known_{c}")) & not_one("fl_restr")
        measures += [F.count_if(hit).alias(f"growths_{c}"), F.min(F.when(hit, F.col(MONTH))).alias(f"first_growth_{c}")]
    return histories(panel, columns, known).groupBy(KEY).agg(F.count(F.lit(1)).alias(DATED_ROWS), *measures)


# --- default logic -----------------------------------------------------------------

def dpd_missing(panel: DataFrame, overall_threshold: float = 0.05, jump: float = 0.10) -> DataFrame:
    """Overall and monthly null rate of days past due, with month-to-month jumps."""
    months, rate = monthly(panel, ["past_d"]), ratio(F.col(ROWS) - F.col("n_past_d"), F.col(ROWS))
    w = Window.partitionBy(F.lit(0)).orderBy("month")
    rates = dated(months).select("month", rate.alias("rate")).withColumn("change", F.col("rate") - F.lag("rate").over(w))
    out = attach_totals(rates, merged(months).select(rate.alias("overall_rate")))
    return out.select("month", "rate", "change", truthy(F.abs("change") > jump).alias("jump"),
                      "overall_rate", truthy(F.col("overall_rate") > overall_threshold).alias("overall_fired"))


DPD_MISSING_AT_CHARGEOFF = RowRule(lambda: F.col("past_d").isNull() & is_one("fl_wo"))


def dpd_missing_at_chargeoff(panel: DataFrame) -> DataFrame:
    """Charged-off rows whose days past due are missing."""
    return apply_rule(panel, DPD_MISSING_AT_CHARGEOFF)


def repeat_defaults(panel: DataFrame) -> DataFrame:
    """Accounts with more than one row entering default."""
    found = ["events", "first_event", "last_event"]
    return by_account(panel, found).filter(F.col("events") > 1).select(KEY, *found)


def default_rate_trend(panel: DataFrame) -> DataFrame:
    """Monthly forward default rate and new-default rate on functional rows."""
    months = monthly(panel, measures=["functional_rows", *(f"functional_{m}_{c}" for c in ("grp2", "new_evt") for m in ("n", "sum"))])
    return dated(months).filter("functional_rows > 0").select(
        "month", F.col("functional_rows").alias("rows"), ratio("functional_sum_grp2", "functional_n_grp2").alias("forward_rate"),
        ratio("functional_sum_new_evt", "functional_n_new_evt").alias("new_default_rate"))


CYCLE_DPD_MISMATCH = RowRule(
    lambda: (F.col("past_d") > 0) & (F.col("past_c") != F.ceil(F.col("past_d") / 30)),
    lambda: F.col("past_d").isNotNull() & F.col("past_c").isNotNull())


def cycle_dpd_mismatch(panel: DataFrame) -> DataFrame:
    """Rows whose cycles past due differ from ceil(days past due / 30)."""
    return apply_rule(panel, CYCLE_DPD_MISMATCH)


# --- performance level and open date ----------------------------------------------

def level_mix(panel: DataFrame) -> DataFrame:
    """Share of each performance level among each month's rows with a level; absent levels are 0."""
    counts = monthly(panel, levels=True).select("month", "level", F.col(ROWS).alias("count"))
    known = F.col("level").isNotNull()
    months = dated(counts).groupBy("month").agg(
        F.sum(F.when(known, F.col("count"))).alias("_known"),
        F.map_from_entries(F.collect_list(F.when(known, F.struct("level", "count")))).alias("_counts"))
    levels = counts.agg(F.collect_set("level")).scalar()
    grid = months.withColumn("_levels", levels).withColumn("level", F.explode("_levels"))
    count = F.try_element_at("_counts", F.col("level"))
    return grid.select("month", "level", F.coalesce(count / F.col("_known"), F.lit(0.0)).alias("share"))


def functional_share(panel: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Share of functional rows (grp1 = 0) among all rows; fired below ``threshold``."""
    agg = merged(monthly(panel, measures=["functional_rows"])).select(F.col("functional_rows").alias("functional"), F.col(ROWS).alias("rows"))
    rate = ratio("functional", "rows")
    return agg.select("functional", "rows", rate.alias("rate"), truthy(rate < threshold).alias("fired"))


def open_date_missing(panel: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Null rate of the open date."""
    return null_share(panel, "dt_start", threshold)


OPENED_AFTER_OBSERVATION = RowRule(lambda: F.trunc("dt_start", "month") > F.trunc(MONTH, "month"))


def opened_after_observation(panel: DataFrame) -> DataFrame:
    """Rows whose opening month is later than the observation month."""
    return apply_rule(panel, OPENED_AFTER_OBSERVATION)


def negative_age(panel: DataFrame) -> DataFrame:
    """Rows with negative months on book."""
    agg = merged(monthly(panel, measures=["negative_mos_bk"])).select(F.col("negative_mos_bk").alias("hits"), F.col(ROWS).alias("rows"))
    return agg.select("hits", ratio("hits", "rows").alias("rate"), (F.col("hits") > 0).alias("fired"))


# --- terminal events ---------------------------------------------------------------

def flag_reversal(panel: DataFrame, flag: str) -> DataFrame:
    """Accounts whose ``flag`` goes from 1 on one row to 0 on the next (adjacent rows, gaps ignored)."""
    per = transitions(panel, (flag,)).select(KEY, F.col(f"reversals_{flag}").alias("reversals"), F.col(f"first_reversal_{flag}").alias("first_reversal"))
    return per.filter(F.col("reversals") > 0)


def closure_reversal(panel: DataFrame) -> DataFrame:
    """Accounts whose closed flag reverts from 1 to 0."""
    return flag_reversal(panel, "fl_close")


def chargeoff_reversal(panel: DataFrame) -> DataFrame:
    """Accounts whose charge-off flag reverts from 1 to 0."""
    return flag_reversal(panel, "fl_wo")


CLOSED_WITH_BALANCE = RowRule(lambda: F.col("cur_amt") > 0, lambda: is_one("fl_close"), "closed_rows",
                              accounts_in_scope=False)


def closed_with_balance(panel: DataFrame) -> DataFrame:
    """Closed rows that still carry a positive balance; rate over closed rows."""
    return apply_rule(panel, CLOSED_WITH_BALANCE)


def chargeoff_after_closure(panel: DataFrame) -> DataFrame:
    """Accounts first charged off strictly after they were first closed."""
    found = ["first_close", "first_chargeoff"]
    return by_account(panel, found).filter(truthy(F.col("first_chargeoff") > F.col("first_close"))).select(KEY, *found)


CHARGEOFF_NOT_CLOSED = RowRule(lambda: is_one("fl_wo") & (F.col("fl_close") == 0))


def chargeoff_not_closed(panel: DataFrame) -> DataFrame:
    """Charged-off rows not flagged closed."""
    return apply_rule(panel, CHARGEOFF_NOT_CLOSED)


CHARGEOFF_BEFORE_OPEN = RowRule(lambda: is_one("fl_wo") & (F.col(MONTH) < F.col("dt_start")))


def chargeoff_before_open(panel: DataFrame) -> DataFrame:
    """Charged-off rows observed before the open date (dates, not months)."""
    return apply_rule(panel, CHARGEOFF_BEFORE_OPEN)


def flag_trend(panel: DataFrame, flag: str) -> DataFrame:
    """Monthly counts of ones and zeros of a 0/1 flag."""
    agg = dated(monthly(panel, [flag])).select("month", F.col(f"n_{flag}").alias("n"), F.coalesce(f"sum_{flag}", F.lit(0.0)).alias("ones"))
    return agg.select("month", (F.col("n") - F.col("ones")).alias("zeros"), "ones", "n",
                      ratio("ones", "n").alias("rate"))


def closure_trend(panel: DataFrame) -> DataFrame:
    """Monthly counts of closed and open flags."""
    return flag_trend(panel, "fl_close")


def chargeoff_trend(panel: DataFrame) -> DataFrame:
    """Monthly counts of charged-off and other flags."""
    return flag_trend(panel, "fl_wo")


# --- balance, recovery and rate ----------------------------------------------------

NEGATIVE_BALANCE = RowRule(lambda: F.col("cur_amt") < 0)


def negative_balance(panel: DataFrame) -> DataFrame:
    """Rows with a negative balance."""
    return apply_rule(panel, NEGATIVE_BALANCE)


DELINQUENT_ZERO_BALANCE = RowRule(lambda: (F.col("cur_amt") == 0) & (F.col("past_d") > 0))


def delinquent_zero_balance(panel: DataFrame) -> DataFrame:
    """Rows past due whose balance is exactly zero."""
    return apply_rule(panel, DELINQUENT_ZERO_BALANCE)


DEFAULT_BALANCE_MISSING = RowRule(lambda: F.col("cur_amt").isNull(), lambda: is_one("fl_evt"), "default_rows",
                                  accounts_in_scope=False)


def default_balance_missing(panel: DataFrame) -> DataFrame:
    """Defaulted rows with no balance; rate over defaulted rows."""
    return apply_rule(panel, DEFAULT_BALANCE_MISSING)


NEGATIVE_RECOVERY = RowRule(lambda: F.col("rcv_amt") < 0)


def negative_recovery(panel: DataFrame) -> DataFrame:
    """Months with negative recoveries, with panel-wide hit and account totals."""
    hit = NEGATIVE_RECOVERY.hit()
    totals = rule_counts(panel, hit).select(F.col("hits").alias("total_hits"), "accounts_hit", "accounts")
    monthly = by_month(panel, count_true(hit).alias("hits")).filter(F.col("hits") > 0)
    return attach_totals(monthly, totals).select("month", "hits", "total_hits", "accounts_hit", "accounts")


def recovery_trend(panel: DataFrame) -> DataFrame:
    """Monthly mean, sum and count of recoveries (missing recoveries were filled with 0)."""
    return dated(monthly(panel, ["rcv_amt"])).select(
        "month", ratio("sum_rcv_amt", "n_rcv_amt").alias("mean"), F.coalesce("sum_rcv_amt", F.lit(0.0)).alias("sum"), F.col("n_rcv_amt").alias("n"))


RECOVERY_WITHOUT_DEFAULT = RowRule(lambda: (F.col("rcv_amt") > 0) & (F.col("fl_evt") == 0) & (F.col("fl_wo") == 0))


def recovery_without_default(panel: DataFrame) -> DataFrame:
    """Positive recoveries on rows neither in default nor charged off."""
    return apply_rule(panel, RECOVERY_WITHOUT_DEFAULT)


def zero_interest(panel: DataFrame) -> DataFrame:
    """Rows with a zero interest rate, over rows with a rate."""
    agg = merged(monthly(panel, ["ann_rate"], ["zero_ann_rate"])).select(F.col("zero_ann_rate").alias("hits"), F.col("n_ann_rate").alias("present"))
    return agg.select("hits", "present", ratio("hits", "present").alias("rate"), (F.col("hits") > 0).alias("fired"))


EXTREME_INTEREST = RowRule(lambda: (F.col("ann_rate") > 0.5) | (F.col("ann_rate") < 0))


def extreme_interest(panel: DataFrame) -> DataFrame:
    """Rows with an interest rate above one half or below zero."""
    return apply_rule(panel, EXTREME_INTEREST)


def balance_trend(panel: DataFrame) -> DataFrame:
    """Monthly sum, mean and exact median of balances."""
    summary = dated(monthly(panel, ["cur_amt"])).select(
        "month", F.coalesce("sum_cur_amt", F.lit(0.0)).alias("sum"), ratio("sum_cur_amt", "n_cur_amt").alias("mean"))
    return summary.join(monthly_median(panel, "cur_amt"), "month", "left").select("month", "sum", "mean", "median")


def interest_trend(panel: DataFrame) -> DataFrame:
    """Monthly mean and exact median interest rate."""
    summary = dated(monthly(panel, ["ann_rate"])).select("month", ratio("sum_ann_rate", "n_ann_rate").alias("mean"))
    return summary.join(monthly_median(panel, "ann_rate"), "month", "left").select("month", "mean", "median")


def low_recovery_months(panel: DataFrame, z: float = -1.5, min_months: int = 6) -> DataFrame:
    """Months whose mean recovery is unusually low against the other months, lowest first."""
    trend = recovery_trend(panel).select("month", "mean").filter(F.col("mean").isNotNull())
    scored = series_zscores(trend, "mean", min_points=min_months)
    low = scored.filter(truthy(F.col("z") < z))
    w = Window.partitionBy(F.lit(0)).orderBy("z", "month")
    return low.select("month", "mean", "z", "overall_mean", "overall_sd",
                      F.row_number().over(w).alias("rank"))


# --- default balance and time to default -------------------------------------------

NEGATIVE_DEFAULT_BALANCE = RowRule(lambda: F.col("fwd_amt") < 0)


def negative_default_balance(panel: DataFrame) -> DataFrame:
    """Rows with a negative balance at default."""
    return apply_rule(panel, NEGATIVE_DEFAULT_BALANCE)


def _balance_gap():
    return F.abs(F.col("fwd_amt") - F.col("cur_amt")) / F.greatest(F.abs(F.col("cur_amt")), F.lit(1.0))


DEFAULT_BALANCE_GAP = RowRule(lambda: _balance_gap() > 0.1,
                              lambda: is_one("new_evt") & F.col("fwd_amt").isNotNull() & F.col("cur_amt").isNotNull())


def default_balance_gap(panel: DataFrame) -> DataFrame:
    """New defaults whose recorded default balance differs from the current balance by more than a tenth."""
    base = apply_rule(panel, DEFAULT_BALANCE_GAP)
    gaps = panel.filter(DEFAULT_BALANCE_GAP.scope()).select(_balance_gap().alias("gap"))
    med = exact_median(gaps, [], "gap", "median_gap").select("median_gap")
    med = med.unionByName(med.sparkSession.createDataFrame([(None,)], "median_gap double")).agg(
        F.max("median_gap").alias("median_gap"))
    out = attach_totals(base, med)
    return out.select("hits", "scope_rows", "rate", "median_gap", "accounts_hit", "accounts",
                      "account_rate", "fired")


ZERO_DEFAULT_BALANCE = RowRule(lambda: (F.col("fwd_amt") == 0) & is_one("fl_evt"))


def zero_default_balance(panel: DataFrame) -> DataFrame:
    """Defaulted rows whose balance at default is exactly zero."""
    return apply_rule(panel, ZERO_DEFAULT_BALANCE)


def time_to_default_missing(panel: DataFrame) -> DataFrame:
    """Missing months-to-default over all rows of accounts that ever enter default."""
    per = by_account(panel, ["events", "no_time_to_default"]).filter("events > 0")
    agg = per.agg(F.coalesce(F.sum("no_time_to_default"), F.lit(0)).cast("bigint").alias("missing"),
                  F.coalesce(F.sum(ACCOUNT_ROWS), F.lit(0)).cast("bigint").alias("rows"))
    return agg.select("missing", "rows", ratio("missing", "rows").alias("rate"), (F.col("missing") > 0).alias("fired"))


NEGATIVE_TIME_TO_DEFAULT = RowRule(lambda: F.col("mos_to_evt") < 0)


def negative_time_to_default(panel: DataFrame) -> DataFrame:
    """Rows with negative months to default."""
    return apply_rule(panel, NEGATIVE_TIME_TO_DEFAULT)


def time_to_default_trend(panel: DataFrame, min_rows: int = 100) -> DataFrame:
    """Monthly mean, median and count of non-negative months to default (needs over ``min_rows`` values)."""
    n, total = F.col("known_n_mos_to_evt"), F.col("known_sum_mos_to_evt")
    months = monthly(panel, measures=["known_n_mos_to_evt", "known_sum_mos_to_evt"])
    summary = dated(months).filter(n > 0).select("month", ratio(total, n).alias("mean"), n.alias("n"))
    out = summary.join(monthly_median(panel, "mos_to_evt"), "month", "left")
    return attach_totals(out, merged(months).select(n.alias("_total"))).filter(F.col("_total") > min_rows).select("month", "mean", "median", "n")


# --- origination and restructuring -------------------------------------------------

BALANCE_OVER_LOAN_VALUE = RowRule(
    lambda: F.col("cur_amt") > F.col("face_val") * 1.1,
    lambda: F.col("face_val").isNotNull() & F.col("cur_amt").isNotNull() & (F.col("face_val") > 0))


def balance_over_loan_value(panel: DataFrame) -> DataFrame:
    """Rows whose balance exceeds the original loan value by more than ten percent."""
    return apply_rule(panel, BALANCE_OVER_LOAN_VALUE)


def value_changes(panel: DataFrame, column: str, tolerance: float = 0.001) -> DataFrame:
    """Accounts whose ``column`` varies over their history by more than ``tolerance`` of its maximum."""
    per = by_account(panel, [f"lo_{column}", f"hi_{column}"]).select(KEY, F.col(f"lo_{column}").alias("lo"), F.col(f"hi_{column}").alias("hi"))
    change = (F.col("hi") - F.col("lo")) / F.col("hi")
    return (per.filter(truthy(F.col("hi") > 0))
            .withColumn("change", change)
            .filter(F.col("change") > tolerance))


def loan_value_changes(panel: DataFrame) -> DataFrame:
    """Accounts whose original loan value changes over their history."""
    return value_changes(panel, "face_val")


def loan_value_trend(panel: DataFrame) -> DataFrame:
    """Monthly mean, exact median and count of positive loan values."""
    n, total = F.col("positive_n_face_val"), F.col("positive_sum_face_val")
    months = dated(monthly(panel, measures=["positive_n_face_val", "positive_sum_face_val"])).filter(n > 0)
    summary = months.select("month", ratio(total, n).alias("mean"), n.alias("n"))
    return summary.join(monthly_median(panel, "face_val"), "month", "left").select("month", "mean", "median", "n")


def booked_amount_changes(panel: DataFrame) -> DataFrame:
    """Accounts whose booked amount changes over their history."""
    return value_changes(panel, "init_amt")


BOOKED_VS_LOAN_VALUE = RowRule(
    lambda: F.abs(F.col("init_amt") - F.col("face_val")) / F.col("face_val") > 0.01,
    lambda: F.col("init_amt").isNotNull() & F.col("face_val").isNotNull() & (F.col("face_val") > 0),
    accounts_in_scope=False)


def booked_vs_loan_value(panel: DataFrame) -> DataFrame:
    """Rows whose booked amount differs from the loan value by more than one percent."""
    return apply_rule(panel, BOOKED_VS_LOAN_VALUE)


def restructure_trend(panel: DataFrame) -> DataFrame:
    """Share of restructured rows per month, plus an overall row with a null month."""
    months, rate = monthly(panel, ["fl_restr"]), ratio("sum_fl_restr", "n_fl_restr").alias("rate")
    return dated(months).select("month", rate).unionByName(merged(months).select(F.lit(None).cast("date").alias("month"), rate))


def unflagged_term_change(panel: DataFrame) -> DataFrame:
    """Never-restructured accounts whose term differs between adjacent rows."""
    per = transitions(panel, ("tot_term",)).select(KEY, F.col("changes_tot_term").alias("changes"), "restructured")
    accounts = panel.agg(F.count_distinct(KEY).alias("accounts"))
    hits = per.filter((F.col("changes") > 0) & truthy(F.col("restructured") == 0))
    return attach_totals(hits, accounts).select(KEY, "changes", "accounts")



def approx_balance_quantiles(panel: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Monthly balance count (exact) and approximate 10th, 50th and 90th percentiles.

    One pass with a mergeable sketch per month: each returned value is a balance
    of that month whose rank is within ``n / accuracy`` of the exact rank, for
    panels too large for exact quantiles to be worth their second pass.
    """
    agg = by_month(panel, F.count("cur_amt").alias("n"),
                   F.percentile_approx("cur_amt", [0.1, 0.5, 0.9], accuracy).alias("_q"))
    return agg.select("month", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p90"))
