"""The shipped checks: what each runs, when it runs, and how its result reads as findings.

Impacts, tags and on/off gates are the shipped policy; a run can switch gated
checks on by id.  ``needs`` lists the panel columns a check reads: a check whose
columns are absent is skipped, as a panel without a maturity date skips the
maturity checks.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelaudit.operators import workout
from panelaudit.operators.rules import RowRule
from panelaudit.operators.summaries import account_maturities, account_months, account_summary, month_summary
from panelaudit.plans import consistency as C
from panelaudit.plans import data_quality as D
from panelaudit.plans import revolving as R
from panelaudit.plans import scores as S
from panelaudit.plans import term as T
from panelaudit.plans import tracking as K
from panelaudit.plans.findings import CheckSpec
from panelaudit.sources.storage import written
from panelaudit.sources.tables import Variable

DATA = ("Data",)
LGD = ("LGD",)
PD = ("PD",)
EAD = ("EAD",)
SCORE_TAGS = ("Score_Alignment", "PD", "SICR")

CATEGORIES = ("data_quality", "consistency", "score_alignment", "trends", "account_tracking", "term", "revolving")


def _p(fn):
    return lambda panel, dictionary: fn(panel)


def _pd(fn):
    return lambda panel, dictionary: fn(panel, dictionary)


def _dpd_overall(panel: DataFrame, dictionary) -> DataFrame:
    return C.dpd_missing(panel).agg(F.max("overall_rate").alias("overall_rate"),
                                    F.max("overall_fired").alias("fired"))


def _with_fired(fn, condition):
    """Run ``fn`` and add ``fired`` from ``condition()`` (built lazily, inside a session)."""
    def run(panel, dictionary):
        out = fn(panel)
        return out.withColumn("fired", F.coalesce(condition(), F.lit(False)))
    return run


def _limit_jump_totals(panel: DataFrame, dictionary) -> DataFrame:
    return R.limit_jumps(panel).agg(F.max("total_hits").alias("hits"),
                                    F.coalesce(F.max("total_hits") > 0, F.lit(False)).alias("fired"))


def _score_missing_overall(score: str):
    def run(panel, dictionary):
        return S.score_missing(panel).filter(F.col("month").isNull() & (F.col("score_name") == score))
    return run


def _limit_absent(panel: DataFrame, dictionary) -> DataFrame:
    return R.limit_missing(panel).select("absent", F.col("absent").alias("fired"))


def _spec(check_id, section, run, variable, impact, parameters, **kw) -> CheckSpec:
    return CheckSpec(check_id=check_id, section=section, run=run, variable=variable, impact=impact,
                     parameters=tuple(parameters), **kw)


DQ, CO, SA, TS, AT, TM, RV = CATEGORIES[0], CATEGORIES[1], CATEGORIES[2], CATEGORIES[3], CATEGORIES[4], \
    CATEGORIES[5], CATEGORIES[6]

CHECKS: tuple[CheckSpec, ...] = (
    # column quality
    _spec("DQ0", DQ, _pd(D.required_columns), "ALL", "High", DATA, shape="rows", fired=None, variable_col="variable",
          description="Required column absent"),
    _spec("DQ1", DQ, _pd(D.missing_rate), "ALL", "Low", DATA, shape="rows", variable_col="variable",
          description="Missing values above 5%"),
    _spec("DQ1_HEATMAP", DQ, _pd(D.missing_matrix), "ALL", "Low", DATA, shape="info",
          description="Missing-value rate by variable and month"),
    _spec("DQ2", DQ, _pd(D.below_minimum), "ALL", "Low", DATA, shape="rows", variable_col="variable",
          description="Values below the declared minimum"),
    _spec("DQ3", DQ, _p(D.record_count_drop), "rpt_mth", "High", DATA, shape="rows", fired=None, month_col="month",
          needs=("rpt_mth",), description="Row count fell by more than 10% from the previous month"),
    _spec("DQ3_TREND", DQ, _p(D.record_count_trend), "rpt_mth", "Low", DATA, shape="info", needs=("rpt_mth",),
          description="Rows per month"),
    _spec("DQ4", DQ, _pd(D.outliers_iqr), "ALL", "Low", DATA, shape="rows", variable_col="variable", enabled=False,
          description="Extreme values outside three interquartile ranges"),
    _spec("DQ5", DQ, _pd(D.type_mismatch), "ALL", "Low", DATA, shape="rows", fired=None, variable_col="variable",
          description="Loaded type does not suit the variable class"),
    # series anomalies
    _spec("TS1", TS, _p(D.series_anomaly), "ALL", "Low", DATA, shape="group", fired=None, variable_col="variable",
          enabled=False, needs=("rpt_mth",), description="Monthly mean more than 2.5 deviations from the norm"),
    # default logic
    _spec("DF1", CO, _dpd_overall, "past_d", "Medium", DATA, needs=("past_d", "rpt_mth"),
          description="Days past due missing on more than 5% of rows"),
    _spec("DF1", CO, _p(C.dpd_missing), "past_d", "Medium", DATA, shape="rows", fired="jump", month_col="month",
          needs=("past_d", "rpt_mth"), description="Missing days past due moved by more than 10 points"),
    _spec("DF2", CO, _p(C.dpd_missing_at_chargeoff), "past_d", "Low", ("PD", "Data"), needs=("past_d", "fl_wo"),
          rule=C.DPD_MISSING_AT_CHARGEOFF, description="Charged off with days past due missing"),
    _spec("DF6", CO, _p(C.repeat_defaults), "new_evt", "Low", PD, shape="list", needs=("new_evt",),
          description="Accounts entering default more than once"),
    _spec("DF7", CO, _p(C.default_rate_trend), "grp2", "Low", PD, shape="info", needs=("grp1", "grp2", "new_evt"),
          description="Monthly forward and new default rates"),
    _spec("DF9", CO, _p(C.cycle_dpd_mismatch), "past_c", "Low", DATA, needs=("past_c", "past_d"),
          rule=C.CYCLE_DPD_MISMATCH, description="Cycles past due disagree with days past due"),
    _spec("PL2", CO, _p(C.level_mix), "grp1", "Low", DATA, shape="info", needs=("grp1",),
          description="Performance level mix by month"),
    _spec("PL3", CO, _p(C.functional_share), "grp1", "Low", DATA, needs=("grp1",),
          description="Functional rows below half of the panel"),
    _spec("DO1", CO, _p(C.open_date_missing), "dt_start", "Low", DATA, needs=("dt_start",),
          description="Open date missing on more than 1% of rows"),
    _spec("DO2", CO, _p(C.opened_after_observation), "dt_start", "Low", DATA, needs=("dt_start",),
          rule=C.OPENED_AFTER_OBSERVATION, description="Opened after the observation month"),
    _spec("DO3", CO, _p(C.negative_age), "mos_bk", "Low", DATA, needs=("mos_bk",),
          description="Negative months on book"),
    # terminal events
    _spec("TE1", CO, _p(C.closure_reversal), "fl_close", "Low", ("ERL", "LGD"), shape="list", needs=("fl_close",),
          description="Closed flag reverts to open"),
    _spec("TE2", CO, _p(C.chargeoff_reversal), "fl_wo", "Low", LGD, shape="list", needs=("fl_wo",),
          description="Charge-off flag reverts"),
    _spec("TE3", CO, _p(C.closed_with_balance), "fl_close", "Low", LGD, needs=("fl_close", "cur_amt"),
          rule=C.CLOSED_WITH_BALANCE, description="Closed rows with a positive balance"),
    _spec("TE4", CO, _p(C.chargeoff_after_closure), "fl_wo", "Low", ("LGD", "ERL"), shape="list",
          needs=("fl_wo", "fl_close"), description="Charged off after closure"),
    _spec("TE5", CO, _p(C.chargeoff_not_closed), "fl_wo", "Low", ("LGD", "ERL"), enabled=False,
          needs=("fl_wo", "fl_close"), rule=C.CHARGEOFF_NOT_CLOSED, description="Charged off but not closed"),
    _spec("TE6", CO, _p(C.chargeoff_before_open), "fl_wo", "Low", DATA, needs=("fl_wo", "dt_start"),
          rule=C.CHARGEOFF_BEFORE_OPEN, description="Charged off before the open date"),
    _spec("TE7", CO, _p(C.closure_trend), "fl_close", "Low", DATA, shape="info", needs=("fl_close",),
          description="Closed flags by month"),
    _spec("TE8", CO, _p(C.chargeoff_trend), "fl_wo", "Low", DATA, shape="info", needs=("fl_wo",),
          description="Charge-off flags by month"),
    # balance, recovery, rate
    _spec("LG1", CO, _p(C.negative_balance), "cur_amt", "Low", LGD, needs=("cur_amt",),
          rule=C.NEGATIVE_BALANCE, description="Negative balances"),
    _spec("LG2", CO, _p(C.delinquent_zero_balance), "cur_amt", "Low", LGD, needs=("cur_amt", "past_d"),
          rule=C.DELINQUENT_ZERO_BALANCE, description="Zero balance while past due"),
    _spec("LG3", CO, _p(C.default_balance_missing), "cur_amt", "Low", LGD, needs=("cur_amt", "fl_evt"),
          rule=C.DEFAULT_BALANCE_MISSING, description="Defaulted rows without a balance"),
    _spec("LG4", CO, _p(C.negative_recovery), "rcv_amt", "Low", LGD, shape="list", needs=("rcv_amt",),
          description="Months with negative recoveries"),
    _spec("LG6", CO, _p(C.recovery_trend), "rcv_amt", "Medium", LGD, shape="info", needs=("rcv_amt",),
          description="Monthly recoveries"),
    _spec("LG7", CO, _p(C.recovery_without_default), "rcv_amt", "Low", LGD, needs=("rcv_amt", "fl_evt", "fl_wo"),
          rule=C.RECOVERY_WITHOUT_DEFAULT, description="Recoveries without default or charge-off"),
    _spec("LG8", CO, _p(C.zero_interest), "ann_rate", "Low", LGD, needs=("ann_rate",),
          description="Zero interest rates"),
    _spec("LG9", CO, _p(C.extreme_interest), "ann_rate", "Low", LGD, needs=("ann_rate",),
          rule=C.EXTREME_INTEREST, description="Interest rates above 0.5 or below 0"),
    _spec("LG10", CO, _p(C.balance_trend), "cur_amt", "Low", DATA, shape="info", needs=("cur_amt",),
          description="Monthly balance profile"),
    _spec("LG11", CO, _p(C.interest_trend), "ann_rate", "Low", LGD, shape="info", needs=("ann_rate",),
          description="Monthly interest-rate profile"),
    _spec("LG12", CO, _p(workout.workout_recovery), "rcv_amt", "Low", LGD, shape="info",
          needs=("new_evt", "rcv_amt"), description="Discounted post-default recovery rate"),
    _spec("LG13", CO, _p(workout.workout_recovery_imputed), "rcv_amt", "Low", LGD, shape="info",
          needs=("new_evt", "cur_amt", "rcv_amt"), description="Recovery rate with imputed cash flows"),
    _spec("LG14", CO, _p(workout.recovery_pattern), "rcv_amt", "Low", LGD, shape="info",
          needs=("new_evt", "rcv_amt"), description="Post-default recovery pattern"),
    _spec("LG15", CO, _p(C.low_recovery_months), "rcv_amt", "Low", LGD, shape="list", needs=("rcv_amt",),
          description="Months with unusually low recoveries"),
    # default balance and time to default
    _spec("NB2", CO, _p(C.negative_default_balance), "fwd_amt", "Low", LGD, needs=("fwd_amt",),
          rule=C.NEGATIVE_DEFAULT_BALANCE, description="Negative balance at default"),
    _spec("NB3", CO, _p(C.default_balance_gap), "fwd_amt", "Low", LGD, needs=("fwd_amt", "cur_amt", "new_evt"),
          description="Default balance differs from the balance by more than 10%"),
    _spec("NB4", CO, _p(C.zero_default_balance), "fwd_amt", "Medium", LGD, needs=("fwd_amt", "fl_evt"),
          rule=C.ZERO_DEFAULT_BALANCE, description="Zero balance at default"),
    _spec("MD1", CO, _p(C.time_to_default_missing), "mos_to_evt", "Low", PD, needs=("mos_to_evt", "new_evt"),
          description="Months to default missing on defaulting accounts"),
    _spec("MD2", CO, _p(C.negative_time_to_default), "mos_to_evt", "Low", PD, needs=("mos_to_evt",),
          rule=C.NEGATIVE_TIME_TO_DEFAULT, description="Negative months to default"),
    _spec("MD3", CO, _p(C.time_to_default_trend), "mos_to_evt", "Low", PD, shape="info", needs=("mos_to_evt",),
          description="Monthly months-to-default profile"),
    # origination and restructuring
    _spec("LV1", CO, _p(C.balance_over_loan_value), "face_val", "Low", EAD, needs=("face_val", "cur_amt"),
          rule=C.BALANCE_OVER_LOAN_VALUE, description="Balance above 110% of the loan value"),
    _spec("LV2", CO, _p(C.loan_value_changes), "face_val", "Low", EAD, shape="list", needs=("face_val",),
          description="Loan value changes over the account history"),
    _spec("LV3", CO, _p(C.loan_value_trend), "face_val", "Low", EAD, shape="info", needs=("face_val",),
          description="Monthly loan-value profile"),
    _spec("BA1", CO, _p(C.booked_amount_changes), "init_amt", "Low", DATA, shape="list", needs=("init_amt",),
          description="Booked amount changes over the account history"),
    _spec("BA2", CO, _p(C.booked_vs_loan_value), "init_amt", "Low", DATA, needs=("init_amt", "face_val"),
          rule=C.BOOKED_VS_LOAN_VALUE, description="Booked amount differs from the loan value by more than 1%"),
    _spec("RS1", CO, _p(C.restructure_trend), "fl_restr", "Low", ("Score_Alignment",), shape="info",
          needs=("fl_restr",), description="Restructured share by month"),
    _spec("RS2", CO, _p(C.unflagged_term_change), "tot_term", "Low", ("Score_Alignment",), shape="list",
          needs=("fl_restr", "tot_term"), description="Term changes on never-restructured accounts"),
    # score alignment
    _spec("SA1", SA, _p(S.score_monotonicity), "score", "Medium", SCORE_TAGS, shape="group",
          variable_col="score_name", needs=("grp2",), description="Default rate not monotonic across score segments"),
    _spec("SA3", SA, _p(S.score_heatmap), "score", "Low", SCORE_TAGS, shape="group", fired=None,
          variable_col="score_name", reference_only=True, needs=("grp2",),
          description="Default rate by score segment and month"),
    _spec("SA4", SA, _p(S.score_extremes), "score", "Low", SCORE_TAGS, shape="rows", variable_col="score_name",
          needs=("grp2",), description="Scores of zero or above 1000"),
    _spec("SA5", SA, _score_missing_overall("sc_orig"), "sc_orig", "Low", SCORE_TAGS, shape="rows", fired=None,
          reference_only_col="issue", needs=("grp2", "sc_orig"), description="Origination score missing"),
    _spec("SA6", SA, _score_missing_overall("sc_curr"), "sc_curr", "Low", SCORE_TAGS, shape="rows", fired=None,
          reference_only_col="issue", needs=("grp2", "sc_curr"), description="Behaviour score missing"),
    _spec("SA7", SA, _p(S.score_drift), "score", "High", SCORE_TAGS, shape="group", variable_col="score_name",
          needs=("grp2",), description="Monthly mean score drifts more than 2.5 deviations"),
    _spec("SA8", SA, _p(S.segment_default_trend), "score", "Low", SCORE_TAGS, shape="group", fired=None,
          variable_col="score_name", reference_only=True, needs=("grp2",),
          description="Monthly default rate by score segment"),
    _spec("SA9", SA, _with_fired(S.segment_crossings, lambda: F.col("total") > 0), "score", "Medium", SCORE_TAGS,
          shape="group", variable_col="score_name", needs=("grp2",),
          description="Score segments swap order in default rate"),
    # account tracking
    _spec("AT1", AT, _p(K.right_censoring), "eid", "Low", ("ERL", "DF", "LGD"), needs=("rpt_mth",),
          description="Accounts stop reporting without a terminal event"),
    _spec("AT2", AT, _p(K.attrition_trend), "eid", "Medium", DATA, shape="info", needs=("rpt_mth",),
          description="Monthly attrition of non-terminal accounts"),
    _spec("AT3", AT, _p(K.single_record_accounts), "eid", "Low", ("ERL", "PD"), enabled=False,
          description="Accounts with a single row"),
    _spec("AT4", AT, _p(K.record_gaps), "eid", "Low", ("Data", "ERL"), needs=("rpt_mth",),
          description="Gaps of more than a month in account histories"),
    _spec("AT5", AT, _p(K.incomplete_months), "rpt_mth", "Low", DATA, shape="rows", fired=None, month_col="month",
          needs=("rpt_mth",), description="Month with fewer than half the median accounts"),
    _spec("AT6", AT, _p(K.censored_profile), "ALL", "Medium", PD, shape="rows", fired=None, variable_col="variable",
          needs=("rpt_mth",), description="Censored accounts differ from the others"),
    _spec("AT7", AT, _p(K.left_censoring), "dt_start", "Medium", DATA, enabled=False, needs=("dt_start",),
          description="Accounts opened before the panel starts"),
    _spec("AT8", AT, _with_fired(K.post_default_coverage, lambda: F.col("short") > 0), "fl_evt", "Low", LGD,
          enabled=False, needs=("fl_evt",), description="Defaulted accounts tracked for under 12 months"),
    _spec("AT9", AT, _p(K.exit_classification), "eid", "Medium", ("ERL", "DF", "PD"), shape="info",
          needs=("rpt_mth",), description="How accounts that stop reporting ended"),
    _spec("AT10", AT, _p(K.attrition_spikes), "eid", "Medium", ("ERL", "DF", "LGD"), shape="list",
          needs=("rpt_mth",), description="Months with attrition of 4% or more"),
    # term products
    _spec("TM1", TM, _p(T.maturity_missing), "dt_end", "Low", ("DF", "ERL"), needs=("dt_end",),
          description="Maturity date missing on more than 5% of rows"),
    _spec("TM2", TM, _p(T.maturity_before_open), "dt_end", "Low", ("DF", "ERL"), needs=("dt_end", "dt_start"),
          rule=T.MATURITY_BEFORE_OPEN, description="Maturity before the open date"),
    _spec("TM3", TM, _p(T.matured_but_open), "dt_end", "Low", ("ERL",), needs=("dt_end", "fl_close", "grp1"),
          rule=T.MATURED_BUT_OPEN, description="Functional rows past maturity not closed"),
    _spec("TM4", TM, _p(T.maturity_changes), "dt_end", "Medium", ("DF",), shape="list", enabled=False,
          needs=("dt_end",), description="Maturity changes on never-restructured accounts"),
    _spec("TM5", TM, _p(T.term_distribution), "tot_term", "Medium", ("DF", "ERL"), shape="info",
          needs=("tot_term",), description="Distribution of loan terms"),
    _spec("TM6", TM, _p(T.term_growth), "tot_term", "High", ("ERL",), shape="list", enabled=False,
          needs=("tot_term",), description="Term grows without a restructure flag"),
    _spec("TM7", TM, _p(T.negative_remaining_term), "rem_term", "Low", ("DF",), needs=("rem_term",),
          rule=T.NEGATIVE_REMAINING_TERM, description="Negative remaining term"),
    _spec("TM8", TM, _p(T.term_identity), "rem_term", "Low", ("DF",), needs=("rem_term", "mos_bk", "tot_term"),
          rule=T.TERM_IDENTITY, description="Months on book plus remaining term differ from the term"),
    _spec("TM9", TM, _p(T.remaining_vs_maturity), "rem_term", "Low", ("DF", "ERL"), needs=("rem_term", "dt_end"),
          rule=T.REMAINING_VS_MATURITY, description="Remaining term disagrees with the time to maturity"),
    # revolving products
    _spec("RV0", RV, _limit_absent, "max_lim", "Low", EAD, description="Credit limit column absent"),
    _spec("RV1", RV, _p(R.limit_missing), "max_lim", "Low", EAD, needs=("max_lim",),
          description="Credit limit missing on more than 1% of rows"),
    _spec("RV2", RV, _p(R.limit_not_positive), "max_lim", "Low", EAD, needs=("max_lim",),
          rule=R.LIMIT_NOT_POSITIVE, description="Credit limit zero or negative"),
    _spec("RV3", RV, _p(R.limit_extreme), "max_lim", "Low", EAD, needs=("max_lim",),
          description="Credit limits above the 99.9th percentile"),
    _spec("RV4", RV, _p(R.utilization_distribution), "max_lim", "Low", EAD, shape="info",
          needs=("max_lim", "cur_amt"), description="Utilization distribution"),
    _spec("RV5", RV, _limit_jump_totals, "max_lim", "Low", EAD, needs=("max_lim",),
          description="Credit limit changes above 50%"),
)


# Checks that read a summary shared by a run instead of the panel.
READS = {check: summary for summary, checks in {
    "months": ("DQ1", "DQ1_HEATMAP", "DQ2", "DQ3", "DQ3_TREND", "TS1", "DF1", "DF7", "PL3", "DO1", "DO3", "TE7", "TE8", "LG6", "LG8",
               "LG10", "LG11", "LG15", "MD3", "LV3", "RS1", "TM1", "RV1"),
    "levels": ("PL2",),
    "accounts": ("DF6", "TE4", "MD1", "LV2", "BA1", "AT1", "AT3", "AT6", "AT8", "AT9"),
    "maturities": ("TM4",),
    "account_months": ("AT2", "AT4", "AT5", "AT10"),
    "transitions": ("TE1", "TE2", "RS2"),
    "limits": ("RV5",),
    "scores": ("SA1", "SA3", "SA4", "SA5", "SA6", "SA7", "SA8", "SA9"),
}.items() for check in checks}


def shared_summaries(panel: DataFrame, dictionary: dict[str, Variable], checks: Iterable[str], rules: Mapping[str, RowRule],
                     parallelism: int = 8) -> dict[str, DataFrame]:
    """The summaries that the ``checks`` read, each from one pass over the panel, and the panel itself.

    Summaries by month are small and become local tables; the others are written once.
    ``rules`` are counted by account.
    """
    wanted = {READS.get(check, "panel") for check in checks} | ({"accounts"} if rules else set())
    build = {
        "accounts": lambda: {"accounts": written(account_summary(panel, rules), "accounts")},
        "maturities": lambda: {"maturities": written(account_maturities(panel), "maturities")},
        "account_months": lambda: {"account_months": written(account_months(panel), "account-months")},
        "transitions": lambda: {"transitions": written(C.transitions(panel), "transitions")},
        "scores": lambda: {"scores": written(S.score_counts(panel), "scores")},
        "limits": lambda: {"limits": written(R.limit_changes(panel), "limits")},
        "months": lambda: dict(zip(("months", "levels"), month_summary(panel, D.declared_minima(panel, dictionary)))),
    }
    if "levels" in wanted:
        wanted.add("months")
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        parts = list(pool.map(lambda name: build[name](), [name for name in build if name in wanted]))
    return {"panel": panel} | {name: table for part in parts for name, table in part.items()}


def checks_for(categories, product_type: str) -> list[CheckSpec]:
    """Checks of the given categories that apply to ``product_type``; unknown categories raise."""
    unknown = [c for c in categories if c not in CATEGORIES]
    if unknown:
        raise ValueError(f"unknown check categories {unknown}; known: {list(CATEGORIES)}")
    skip = {"term": {RV}, "revolving": {TM}}.get(product_type, {TM, RV})
    return [s for s in CHECKS if s.section in categories and s.section not in skip]
