"""The panel that credit-loss models read, and the reports on defaults drawn from it.

The delivered panel restates account-months, repeats rows and collects unmatched records in
a suspense account.  ``judged_rows`` gives every distinct row one verdict; the rows without a
reason against them form the model-ready panel, with one row per account and month.  As the
suspense account is set aside first, an account's history here is bounded by the calendar,
so windows over one account stay small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelaudit.functions.columns import count_true, is_one, ratio, truthy
from panelaudit.sources.storage import run_dir

SUSPENSE_ACCOUNT = 999_999_999_999
KEPT = "kept"
TARGET_MONTHS = 12


def month_number(column: str | Column) -> Column:
    return F.year(column) * 12 + F.month(column)


def judged_rows(panel: DataFrame, suspense: int = SUSPENSE_ACCOUNT) -> DataFrame:
    """Every distinct row with its ``verdict``: kept, no month, suspense, superseded or conflict.

    An account-month keeps its row of the latest load; if different rows share that load
    time, all rows of the account-month are in conflict.  A missing load time counts as the earliest.
    """
    aside = F.when(F.col("rpt_mth").isNull(), "no month").when(F.col("eid") == suspense, "suspense")
    unusable = panel.filter(aside.isNotNull()).distinct().withColumn("verdict", aside)
    # One shuffle serves both the removal of copies and the comparison within account-months.
    rows = panel.filter(aside.isNull()).repartition("eid", "rpt_mth").distinct()
    key = Window.partitionBy("eid", "rpt_mth")
    latest = rows.withColumn("_latest", F.col("load_ts").eqNullSafe(F.max("load_ts").over(key)))
    verdict = (F.when(F.count_if("_latest").over(key) > 1, "conflict")
               .when(~F.col("_latest"), "superseded").otherwise(KEPT))
    return latest.withColumn("verdict", verdict).drop("_latest").unionByName(unusable)


def clean_rows(panel: DataFrame) -> DataFrame:
    """One current row per account and month."""
    return judged_rows(panel).filter(F.col("verdict") == KEPT).drop("verdict")


def model_ready_panel(panel: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write all judged rows by verdict and month, check the kept ones and return them.

    The folder ``verdict=kept`` is the model-ready panel; the rejected and superseded rows
    lie beside it under their reason.
    """
    spark = panel.sparkSession
    out_dir = out_dir or run_dir(spark, "model-ready-panel")
    rows = judged_rows(panel).withColumn("month", F.date_format("rpt_mth", "yyyy-MM"))
    # Rebalancing gives each month few files and still splits a month too large for one task.
    rows.hint("rebalance", "verdict", "month").write.partitionBy("verdict", "month").parquet(out_dir)
    kept = spark.read.schema(rows.schema).parquet(out_dir).filter(F.col("verdict") == KEPT)
    repeated = kept.groupBy("eid", "rpt_mth").count().filter("count > 1")
    if not repeated.isEmpty():
        raise ValueError("the model-ready panel repeats an account and month")
    return kept.select(panel.columns)


def target_reconciliation(panel: DataFrame) -> DataFrame:
    """Delivered default targets against those recomputed from each account's own history.

    A value is compared only where the history can decide it: the earlier month exists, or
    the next twelve months are known.  Forward targets are compared on rows not in default.
    """
    rows = clean_rows(panel).withColumn("_m", month_number("rpt_mth"))
    account = Window.partitionBy("eid")
    ordered = account.orderBy("_m")
    earlier, ahead = ordered.rangeBetween(-1, -1), ordered.rangeBetween(1, TARGET_MONTHS)
    later = ordered.rangeBetween(1, Window.unboundedFollowing)
    defaulted = is_one("fl_evt")
    rows = rows.select(
        "*", (F.count(F.lit(1)).over(earlier) > 0).alias("_has_earlier"),
        F.first("fl_evt").over(earlier).alias("_evt"), F.first("fl_wo").over(earlier).alias("_wo"),
        F.coalesce(F.max(defaulted.cast("int")).over(ahead), F.lit(0)).alias("_soon"),
        (F.min(F.when(defaulted, F.col("_m"))).over(later) - F.col("_m")).alias("_until"),
        (F.max("_m").over(account) - F.col("_m") >= TARGET_MONTHS).alias("_known"))
    has_earlier, sound = F.col("_has_earlier"), truthy(F.col("fl_evt") == 0)
    expected = {
        "lag_fl_evt": (has_earlier, F.col("_evt")),
        "new_evt": (has_earlier, (defaulted & truthy(F.col("_evt") == 0)).cast("int")),
        "lag_fl_wo": (has_earlier, F.col("_wo")),
        "new_wo": (has_earlier, (is_one("fl_wo") & truthy(F.col("_wo") == 0)).cast("int")),
        "grp2": (sound & ((F.col("_soon") == 1) | F.col("_known")), F.col("_soon")),
        "mos_to_evt": (sound & F.col("_until").isNotNull(), F.col("_until")),
    }
    per_account = []
    for name, (decided, value) in expected.items():
        compared = decided & F.col(name).isNotNull()
        per_account += [count_true(compared).alias(f"n_{name}"), count_true(compared & ~F.col(name).eqNullSafe(value)).alias(f"d_{name}")]
    accounts = rows.groupBy("eid").agg(*per_account)
    totals = accounts.agg(*[total for name in expected for total in (
        F.coalesce(F.sum(f"n_{name}"), F.lit(0)).alias(f"n_{name}"), F.coalesce(F.sum(f"d_{name}"), F.lit(0)).alias(f"d_{name}"),
        F.count_if(F.col(f"d_{name}") > 0).alias(f"a_{name}"))])
    lines = F.array(*[F.struct(F.lit(name).alias("variable"), F.col(f"n_{name}").alias("compared"), F.col(f"d_{name}").alias("mismatches"),
                               F.col(f"a_{name}").alias("accounts_hit")) for name in expected])
    return totals.select(F.inline(lines)).select("variable", "compared", "mismatches", ratio("mismatches", "compared").alias("rate"), "accounts_hit")


def default_vintages(panel: DataFrame) -> DataFrame:
    """Cumulative default rate by opening month and age in months.

    A cohort's accounts stay in the denominator whether or not they still report.
    """
    rows = clean_rows(panel)
    accounts = rows.groupBy("eid").agg(
        F.trunc(F.max_by("dt_start", F.when(F.col("dt_start").isNotNull(), F.col("rpt_mth"))), "month").alias("cohort"),
        F.min(F.when(is_one("fl_evt"), F.col("rpt_mth"))).alias("_default"),
        F.min("rpt_mth").alias("_first"), F.max("rpt_mth").alias("_last"))
    age = F.greatest(month_number("_default") - month_number("cohort"), F.lit(0))
    # From here on there is one row per cohort and default age, so single windows stay small.
    counts = accounts.groupBy("cohort", F.when(F.col("_default").isNotNull(), age).alias("_age")).agg(
        F.count(F.lit(1)).alias("_accounts"), F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    everything = Window.partitionBy(F.lit(1))
    counts = counts.withColumn("_first", F.min("_first").over(everything)).withColumn("_last", F.max("_last").over(everything))
    cohorts = counts.filter(F.col("cohort").between(F.trunc("_first", "month"), F.col("_last"))).groupBy("cohort").agg(
        F.sum("_accounts").alias("accounts"), F.max("_last").alias("_last"),
        F.collect_list(F.struct("_age", "_accounts")).alias("_defaults"))
    ages = cohorts.select("cohort", "accounts", "_defaults", F.explode(F.sequence(F.lit(0), month_number("_last") - month_number("cohort"))).alias("age"))
    so_far = F.aggregate("_defaults", F.lit(0).cast("bigint"), lambda total, d: total + F.when(d["_age"] <= F.col("age"), d["_accounts"]).otherwise(0))
    return ages.select("cohort", "age", "accounts", so_far.alias("defaulted")).withColumn("rate", ratio("defaulted", "accounts"))


def delinquency_migration(panel: DataFrame) -> DataFrame:
    """Accounts and balances that move between arrears states from one month to the next."""
    state = (F.when(is_one("fl_wo"), "charged off").when(is_one("fl_close"), "closed").when(is_one("fl_evt"), "default")
             .when(F.col("past_d").isNull(), "unknown").when(F.col("past_d") <= 0, "current").when(F.col("past_d") <= 30, "cycle 1")
             .when(F.col("past_d") <= 60, "cycle 2").otherwise("cycle 3+"))
    rows = clean_rows(panel).select("eid", F.col("rpt_mth").alias("month"), "cur_amt", state.alias("from_state"), month_number("rpt_mth").alias("_m"))
    history = Window.partitionBy("eid").orderBy("_m")
    to_state = F.when(F.lead("_m").over(history) == F.col("_m") + 1, F.lead("from_state").over(history)).otherwise("absent")
    moves = rows.withColumn("to_state", to_state).groupBy("month", "_m", "from_state", "to_state").agg(
        F.count(F.lit(1)).alias("accounts"), F.coalesce(F.sum("cur_amt"), F.lit(0.0)).alias("balance"))
    # The moves hold every month of the panel in a few dozen rows each.
    next_month = Window.partitionBy(F.lit(1)).orderBy("_m").rangeBetween(1, 1)
    moves = moves.withColumn("_next", F.count(F.lit(1)).over(next_month)).filter("_next > 0")
    share = ratio(F.col("accounts"), F.sum("accounts").over(Window.partitionBy("month", "from_state")))
    return moves.select("month", "from_state", "to_state", "accounts", "balance", share.alias("share"))
