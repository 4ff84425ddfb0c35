"""Which accounts the account-level checks find at fault, how many they are, and their histories."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelaudit.operators.running import running_totals
from panelaudit.operators.summaries import MATURITY_MEASURES, by_account
from panelaudit.plans import consistency as C
from panelaudit.plans import term as T
from panelaudit.sources.storage import written

ACCOUNT_CHECKS = {
    "DF6": C.repeat_defaults, "TE1": C.closure_reversal, "TE2": C.chargeoff_reversal, "TE4": C.chargeoff_after_closure,
    "LV2": C.loan_value_changes, "BA1": C.booked_amount_changes, "RS2": C.unflagged_term_change,
    "TM4": T.maturity_changes, "TM6": T.term_growth,
}
# What the checks read of an account: measures of its history, columns compared with the previous row or the last known value.
MEASURES = {
    "DF6": ("events", "first_event", "last_event"), "TE4": ("first_close", "first_chargeoff"),
    "LV2": ("lo_face_val", "hi_face_val"), "BA1": ("lo_init_amt", "hi_init_amt"), "TM4": MATURITY_MEASURES,
}
COMPARED = {"TE1": "fl_close", "TE2": "fl_wo", "RS2": "tot_term"}
KNOWN = {"TM6": "tot_term"}
HISTORY_CHECKS = ("DF6", "TE1", "TE2")
HISTORY_COLUMNS = ("eid", "rpt_mth", "load_ts", "new_evt", "fl_evt", "fl_close", "fl_wo", "past_d", "cur_amt")


def account_summaries(panel: DataFrame, checks: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """All accounts with the measures that ``checks`` read, and their transitions, each from one pass and written once."""
    accounts = by_account(panel, [m for c in checks for m in MEASURES.get(c, ())])
    moves = C.transitions(panel, [COMPARED[c] for c in checks if c in COMPARED], [KNOWN[c] for c in checks if c in KNOWN])
    return written(accounts, "accounts"), written(moves, "transitions")


def accounts_at_fault(accounts: DataFrame, moves: DataFrame, checks: tuple[str, ...]) -> DataFrame:
    """``check_id`` and ``eid`` of every account that a check returns, found in the accounts' summaries."""
    return reduce(DataFrame.unionByName, [
        ACCOUNT_CHECKS[c](accounts if c in MEASURES else moves).select(F.lit(c).alias("check_id"), "eid") for c in checks])


def account_impact(panel: DataFrame) -> DataFrame:
    """Accounts affected by each account-level check, and by any of them (``ANY``), out of all accounts."""
    every, moves = account_summaries(panel, tuple(ACCOUNT_CHECKS))
    found = accounts_at_fault(every, moves, tuple(ACCOUNT_CHECKS)).unionByName(every.select(F.lit("").alias("check_id"), "eid"))
    accounts = found.filter(F.col("eid").isNotNull()).groupBy("eid").agg(
        *[F.max(F.col("check_id") == c).alias(c) for c in ACCOUNT_CHECKS], F.max(F.col("check_id") != "").alias("ANY"))
    names = [*ACCOUNT_CHECKS, "ANY"]
    counts = accounts.agg(F.count(F.lit(1)).alias("total_accounts"), *[F.count_if(F.col(c)).alias(c) for c in names])
    lines = F.array(*[F.struct(F.lit(c).alias("check_id"), F.col(c).alias("affected_accounts"), "total_accounts") for c in names])
    rate = F.coalesce(F.try_divide(F.col("affected_accounts").cast("double"), F.col("total_accounts")), F.lit(0.0))
    return counts.select(F.inline(lines)).withColumn("account_rate", rate)


def example_histories(panel: DataFrame) -> DataFrame:
    """Whole histories of accounts that default repeatedly, reopen, or lose their charge-off flag.

    ``account_rank`` numbers the accounts at fault in a check by ascending id, so that a
    report can show the first few.
    """
    faults = accounts_at_fault(*account_summaries(panel, HISTORY_CHECKS), HISTORY_CHECKS).filter(F.col("eid").isNotNull()).distinct().withColumn("accounts", F.lit(1))
    ranked = running_totals(faults, ["check_id"], "eid", ["accounts"]).select("check_id", F.col("accounts_so_far").alias("account_rank"), "eid")
    ranked = written(ranked, "ranked-accounts")  # Spark knows the size of a written table: few accounts are broadcast, and no panel row is shuffled
    rows = panel.filter(F.col("rpt_mth").isNotNull()).select(*HISTORY_COLUMNS)
    return rows.join(ranked, "eid").select("check_id", "account_rank", *HISTORY_COLUMNS)
