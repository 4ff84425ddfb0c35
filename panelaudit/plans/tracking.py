"""Account tracking: last state, censoring, attrition, gaps, incomplete months and exits.

An account's *last state* takes, for each column independently, its value on
the latest row where it is present, so one account's last balance and last flag
may come from different rows.  *Terminal* means the last closed, charged-off or
default flag equals 1.

Per-account work is expressed as aggregates (``max_by``, ``min``, counts) with
map-side partial aggregation, and month-to-month comparisons run on the
per-account-month aggregate (one row per account and month), so a hot account
never forces its whole history through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelaudit.functions.columns import DAYS_PER_MONTH, count_true, days_between, is_one, ratio, truthy
from panelaudit.operators.profiles import attach_totals, by_month
from panelaudit.operators.quantiles import exact_median
from panelaudit.operators.sequence import previous_month
from panelaudit.operators.summaries import ACCOUNT_ROWS, LAST_COLUMNS, account_months, by_account

KEY = "eid"
MONTH = "rpt_mth"
TERMINAL_FLAGS = ("fl_close", "fl_wo", "fl_evt")
PROFILE_VARIABLES = ("past_d", "cur_amt", "sc_orig", "sc_curr")
EXIT_CLASSES = ("Default", "Closed", "Exclusion", "Censored")


def last_state(panel: DataFrame, columns=LAST_COLUMNS) -> DataFrame:
    """One row per account: last known value of each column, terminal and censored status."""
    cols = [c for c in columns if c in panel.columns or f"last_{c}" in panel.columns]
    accounts = by_account(panel, ["last_month"], cols)
    per = accounts.filter(F.col("last_month").isNotNull()).select(KEY, "last_month", *[F.col(f"last_{c}").alias(c) for c in cols])
    flags = [c for c in TERMINAL_FLAGS if c in cols]
    terminal = F.lit(False)
    for c in flags:
        terminal = terminal | is_one(c)
    out = attach_totals(per.withColumn("terminal", terminal), per.agg(F.max("last_month").alias("latest")))
    censored = (F.col("last_month") < F.add_months("latest", -1)) & ~F.col("terminal")
    return out.select(KEY, "last_month", *cols, "terminal", truthy(censored).alias("censored"))


def right_censoring(panel: DataFrame) -> DataFrame:
    """Share of accounts that stop reporting (more than a month before the end) with no terminal event."""
    agg = last_state(panel).agg(F.count_if("censored").alias("censored"), F.count(F.lit(1)).alias("accounts"))
    return agg.select("censored", "accounts", ratio("censored", "accounts").alias("rate"),
                      (F.col("censored") > 0).alias("fired"))


def _account_months(panel: DataFrame) -> DataFrame:
    """One row per account and month with the number of non-terminal rows in it."""
    return account_months(panel, TERMINAL_FLAGS).filter(F.col(KEY).isNotNull() & F.col(MONTH).isNotNull())


def attrition_trend(panel: DataFrame) -> DataFrame:
    """Per month (but the last): non-terminal rows whose account is absent from the next present month."""
    am = _account_months(panel)
    months = am.select(MONTH).distinct()
    w_cal = Window.partitionBy(F.lit(0)).orderBy(MONTH)
    calendar = months.withColumn("next_month", F.lead(MONTH).over(w_cal))
    w_acc = Window.partitionBy(KEY).orderBy(MONTH)
    seq = (am.withColumn("acct_next", F.lead(MONTH).over(w_acc))
           .join(F.broadcast(calendar), MONTH)
           .filter(F.col("next_month").isNotNull()))
    gone = ~truthy(F.col("acct_next") == F.col("next_month"))
    monthly = seq.groupBy(F.col(MONTH).alias("month")).agg(
        F.coalesce(F.sum(F.when(gone, F.col("open_rows"))), F.lit(0)).cast("bigint").alias("disappeared"),
        F.count(F.lit(1)).alias("active"))
    monthly = monthly.withColumn("rate", ratio("disappeared", "active"))
    totals = monthly.agg(F.coalesce(F.sum("disappeared"), F.lit(0)).cast("bigint").alias("total"),
                         F.avg(F.round("rate", 4)).alias("mean_rate"))
    return attach_totals(monthly, totals).select("month", "disappeared", "active", "rate", "total", "mean_rate")


def attrition_spikes(panel: DataFrame, threshold: float = 0.04) -> DataFrame:
    """Months whose attrition rate reaches ``threshold``; the worst (earliest on ties) is marked."""
    spikes = attrition_trend(panel).filter(F.col("rate") >= threshold)
    w = Window.partitionBy(F.lit(0)).orderBy(F.col("rate").desc(), "month")
    return spikes.select("month", "disappeared", "active", "rate", (F.row_number().over(w) == 1).alias("worst"))


def single_record_accounts(panel: DataFrame) -> DataFrame:
    """Accounts that appear in exactly one row."""
    per = by_account(panel).filter(F.col(KEY).isNotNull())
    agg = per.agg(F.count_if(F.col(ACCOUNT_ROWS) == 1).alias("single"), F.count(F.lit(1)).alias("accounts"))
    return agg.select("single", "accounts", ratio("single", "accounts").alias("rate"), (F.col("single") > 0).alias("fired"))


def gaps_by_account(panel: DataFrame, max_gap: float = 1.0) -> DataFrame:
    """Each account's rows more than ``max_gap`` + 0.5 months after its previous row.

    Rows in the same month are 0 days apart, so only an account-month's first row
    can open a gap; the test runs on the per-account-month sequence.
    """
    gap = truthy(days_between("prev_month", MONTH) / DAYS_PER_MONTH > max_gap + 0.5)
    return previous_month(panel).groupBy(KEY).agg(F.count_if(gap).alias("gaps"))


def record_gaps(panel: DataFrame) -> DataFrame:
    """Gaps of more than a month in account histories, and the accounts that have them."""
    per = gaps_by_account(panel)
    accounts = panel.agg(F.count_distinct(KEY).alias("accounts"))
    agg = per.agg(F.coalesce(F.sum("gaps"), F.lit(0)).cast("bigint").alias("gaps"),
                  F.count_if(F.col("gaps") > 0).alias("accounts_hit"))
    out = attach_totals(agg, accounts)
    return out.select("gaps", "accounts_hit", "accounts", ratio("accounts_hit", "accounts").alias("account_rate"),
                      (F.col("gaps") > 0).alias("fired"))


def incomplete_months(panel: DataFrame, ratio_threshold: float = 0.5, min_months: int = 3) -> DataFrame:
    """Months with fewer distinct accounts than ``ratio_threshold`` x the median month."""
    monthly = by_month(panel, F.count_distinct(KEY).alias("accounts"))
    stats = monthly.agg(F.median("accounts").alias("median"), F.count(F.lit(1)).alias("_months"))
    out = attach_totals(monthly, stats).filter(F.col("_months") >= min_months)
    return (out.filter(F.col("accounts") < ratio_threshold * F.col("median"))
            .select("month", "accounts", "median", ratio("accounts", "median").alias("ratio")))


def censored_profile(panel: DataFrame, variables=PROFILE_VARIABLES, min_accounts: int = 10) -> DataFrame:
    """Last-state means of key variables for censored accounts against the others."""
    ls = last_state(panel)
    cols = [v for v in variables if v in ls.columns]
    aggs = []
    for v in cols:
        aggs += [F.avg(F.when(F.col("censored"), F.col(v))).alias(f"{v}__c"),
                 F.avg(F.when(~F.col("censored"), F.col(v))).alias(f"{v}__o"),
                 F.count(F.when(F.col("censored"), F.col(v))).alias(f"{v}__nc"),
                 F.count(F.when(~F.col("censored"), F.col(v))).alias(f"{v}__no")]
    wide = ls.agg(*aggs)
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(f"{v}__c").cast("double").alias("censored_mean"),
                 F.col(f"{v}__o").cast("double").alias("other_mean"),
                 F.col(f"{v}__nc").alias("censored_accounts"), F.col(f"{v}__no").alias("other_accounts"))
        for v in cols])).alias("r")).select("r.*")
    diff = F.when(F.col("other_mean") != 0,
                  (F.col("censored_mean") - F.col("other_mean")) / F.col("other_mean") * 100)
    return (long.filter((F.col("censored_accounts") >= min_accounts) & (F.col("other_accounts") >= min_accounts))
            .select("variable", "censored_mean", "other_mean", diff.alias("diff_pct"),
                    "censored_accounts", "other_accounts"))


def left_censoring(panel: DataFrame) -> DataFrame:
    """Accounts opened before the panel's first month."""
    first = panel.agg(F.min(MONTH).alias("_first"))
    per = attach_totals(panel.select(KEY, "dt_start"), first).groupBy(KEY).agg(
        count_true(F.col("dt_start") < F.col("_first")).alias("_hits"))
    agg = per.agg(F.count_if(F.col("_hits") > 0).alias("accounts_hit"), F.count(KEY).alias("accounts"))
    return agg.select("accounts_hit", "accounts", ratio("accounts_hit", "accounts").alias("rate"),
                      (F.col("accounts_hit") > 0).alias("fired"))


def post_default_coverage(panel: DataFrame, months: float = 12.0) -> DataFrame:
    """Defaulted accounts tracked for fewer than ``months`` months after their first default."""
    per = by_account(panel, ["first_default", "last_month"])
    tracked = (per.filter(F.col("first_default").isNotNull())
               .select(KEY, (days_between("first_default", "last_month") / DAYS_PER_MONTH).alias("months")))
    agg = tracked.agg(count_true(F.col("months") < months).alias("short"), F.count(F.lit(1)).alias("defaulted"))
    med = exact_median(tracked, [], "months", "median_months").select("median_months")
    med = med.unionByName(panel.sparkSession.createDataFrame([(None,)], "median_months double")).agg(
        F.max("median_months").alias("median_months"))
    out = attach_totals(agg, med)
    return out.select("short", "defaulted", ratio("short", "defaulted").alias("rate"), "median_months")


def exit_classification(panel: DataFrame, exclusion_level: float = 3) -> DataFrame:
    """Accounts ending before the latest month, by how they ended (all four classes listed)."""
    ls = last_state(panel)
    ls = attach_totals(ls, ls.agg(F.max("last_month").alias("latest")))
    ended = ls.filter(F.col("last_month") < F.col("latest"))
    cls = (F.when(is_one("fl_evt"), F.lit("Default"))
           .when(is_one("fl_close"), F.lit("Closed"))
           .when(truthy(F.col("grp1") == exclusion_level), F.lit("Exclusion"))
           .otherwise(F.lit("Censored")))
    counts = ended.select(cls.alias("class")).agg(
        F.count(F.lit(1)).alias("_ended"),
        *[F.count_if(F.col("class") == c).alias(f"_{i}") for i, c in enumerate(EXIT_CLASSES)])
    long = counts.select("_ended", F.explode(F.array(*[
        F.struct(F.lit(c).alias("class"), F.col(f"_{i}").alias("count")) for i, c in enumerate(EXIT_CLASSES)
    ])).alias("r")).select("_ended", "r.*")
    share = F.when(F.col("_ended") == 0, F.lit(0.0)).otherwise(ratio("count", "_ended"))
    return long.select("class", "count", share.alias("share"))
