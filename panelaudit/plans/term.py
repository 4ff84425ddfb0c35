"""Checks run only for term (instalment) products: maturity, term and remaining term."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelaudit.functions.columns import months_elapsed, ratio
from panelaudit.operators.profiles import attach_totals
from panelaudit.operators.rules import RowRule, apply_rule
from panelaudit.operators.summaries import by_account
from panelaudit.plans.consistency import null_share, transitions

KEY = "eid"
MONTH = "rpt_mth"


def maturity_missing(panel: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Null rate of the maturity date."""
    return null_share(panel, "dt_end", threshold)


MATURITY_BEFORE_OPEN = RowRule(lambda: F.col("dt_end") < F.col("dt_start"))


def maturity_before_open(panel: DataFrame) -> DataFrame:
    """Rows whose maturity date precedes the open date."""
    return apply_rule(panel, MATURITY_BEFORE_OPEN)


MATURED_BUT_OPEN = RowRule(lambda: (F.col("grp1") == 0) & (F.col("dt_end") < F.col(MONTH)) & (F.col("fl_close") == 0))


def matured_but_open(panel: DataFrame) -> DataFrame:
    """Functional rows observed after maturity that are not flagged closed."""
    return apply_rule(panel, MATURED_BUT_OPEN)


def maturity_changes(panel: DataFrame) -> DataFrame:
    """Never-restructured accounts with more than one maturity date."""
    found = ["first_maturity", "last_maturity", "maturities"]
    per = by_account(panel, [*found, "restructured"])
    return per.filter((F.col("first_maturity") != F.col("last_maturity")) & (F.col("restructured") == 0)).select(KEY, *found)


def term_bucket(term):
    """Twelve-month bucket label of a non-negative term: '0-12', '13-24', ..."""
    b = F.greatest(F.ceil(term / 12), F.lit(1))
    lower = F.when(b == 1, F.lit(0)).otherwise(12 * (b - 1) + 1)
    return F.concat(lower.cast("string"), F.lit("-"), (12 * b).cast("string"))


def term_distribution(panel: DataFrame) -> DataFrame:
    """Terms over twelve-month buckets, with the row mean and the mean of each account's first term."""
    term = F.col("tot_term")
    known = panel.filter(term.isNotNull())
    buckets = (known.filter(term >= 0).groupBy(term_bucket(term).alias("bucket"))
               .agg(F.count(F.lit(1)).alias("count"), F.min("tot_term").alias("_order")))
    row_stats = panel.agg(F.count("tot_term").alias("_known"), F.avg("tot_term").alias("row_mean"))
    first_term = (known.groupBy(KEY)
                  .agg(F.min_by("tot_term", F.struct(F.col(MONTH).isNull(), MONTH, "load_ts")).alias("_first")))
    account_stats = first_term.agg(F.avg("_first").alias("account_mean"))
    out = attach_totals(attach_totals(buckets, row_stats), account_stats)
    return out.select("bucket", "count", ratio("count", "_known").alias("share"), "row_mean", "account_mean")


def term_growth(panel: DataFrame) -> DataFrame:
    """Accounts whose term rises above its previous known value on a row not flagged restructured."""
    per = transitions(panel, (), known=("tot_term",)).select(
        KEY, F.col("growths_tot_term").alias("growths"), F.col("first_growth_tot_term").alias("first_growth"))
    return per.filter(F.col("growths") > 0)


NEGATIVE_REMAINING_TERM = RowRule(lambda: F.col("rem_term") < 0)


def negative_remaining_term(panel: DataFrame) -> DataFrame:
    """Rows with negative remaining term."""
    return apply_rule(panel, NEGATIVE_REMAINING_TERM)


TERM_IDENTITY = RowRule(
    lambda: F.col("mos_bk") + F.col("rem_term") != F.col("tot_term"),
    lambda: F.col("mos_bk").isNotNull() & F.col("rem_term").isNotNull() & F.col("tot_term").isNotNull(),
    "complete_rows", accounts_in_scope=False)


def term_identity(panel: DataFrame) -> DataFrame:
    """Rows where months on book plus remaining term differ from the term (no tolerance)."""
    return apply_rule(panel, TERM_IDENTITY)


REMAINING_VS_MATURITY = RowRule(
    lambda: F.abs(F.col("rem_term") - months_elapsed(MONTH, "dt_end")) > 2,
    lambda: F.col("rem_term").isNotNull() & F.col("dt_end").isNotNull() & F.col(MONTH).isNotNull(),
    "complete_rows")


def remaining_vs_maturity(panel: DataFrame) -> DataFrame:
    """Rows whose remaining term differs by more than two months from the time left to maturity."""
    return apply_rule(panel, REMAINING_VS_MATURITY)
