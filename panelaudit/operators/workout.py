"""Post-default workout: each default event's following months and discounted recoveries.

A default event is a row entering default with a positive balance at default.
Its *workout window* is the account's rows from the default month on, up to
``months`` months later, each with the elapsed months ``t`` and the discount
factor ``(1 + max(rate, 0)/12) ** t`` of that row's own annual rate.

The band join (same account, month within ``[dft_month, dft_month + months]``)
is written as an equi-join on (account, month): each event is expanded to its
candidate month starts, and the exact ``t = round(days / 30.44)`` then filters
the matches.  Keying on the month as well as the account spreads an account
with many rows over many tasks, and AQE can split any skewed key further.

Recoveries join default *months* instead: an account's events of one month become one
row with their number, so a row meets at most ``months + 1`` of them, however many
events a suspense account collects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelaudit.functions.columns import is_one, months_elapsed, truthy
from panelaudit.operators.profiles import attach_totals
from panelaudit.operators.quantiles import exact_percentiles
from panelaudit.operators.sequence import with_previous
from panelaudit.sources.storage import written

KEY = "eid"
MONTH = "rpt_mth"
WINDOW_COLUMNS = ("eid", "dft_month", "dft_bal", "month", "t", "discount", "rcv_amt", "cur_amt")


def default_events(panel: DataFrame) -> DataFrame:
    """eid, dft_month, dft_bal, _event_ts for rows entering default with a positive balance.

    The balance is the recorded balance at default (``fwd_amt``) when the panel has
    that column, else the current balance.  Repeated event rows are separate events.
    """
    bal = "fwd_amt" if "fwd_amt" in panel.columns else "cur_amt"
    ts = F.col("load_ts") if "load_ts" in panel.columns else F.lit(None).cast("timestamp")
    return (panel.filter(F.col(MONTH).isNotNull() & is_one("new_evt") & (F.col(bal) > 0))
            .select(KEY, F.col(MONTH).alias("dft_month"), F.col(bal).cast("double").alias("dft_bal"),
                    ts.alias("_event_ts")))


def default_months(panel: DataFrame) -> DataFrame:
    """eid, dft_month, events (their number) and _earliest (load time and balance of the first one)."""
    return default_events(panel).groupBy(KEY, "dft_month").agg(
        F.count(F.lit(1)).alias("events"), F.min(F.struct("_event_ts", "dft_bal")).alias("_earliest"))


def dated_rows(panel: DataFrame) -> DataFrame:
    """The panel's rows with a month, as the workout reads them."""
    rate = F.col("ann_rate") if "ann_rate" in panel.columns else F.lit(None).cast("double")
    ts = F.col("load_ts") if "load_ts" in panel.columns else F.lit(None).cast("timestamp")
    return panel.filter(F.col(MONTH).isNotNull()).select(
        KEY, F.col(MONTH).alias("month"), rate.alias("_rate"), "rcv_amt", "cur_amt", ts.alias("_row_ts"))


def in_window(events: DataFrame, rows: DataFrame, months: int, rated: bool) -> DataFrame:
    """Pairs of an event and a later row of its account, with ``t`` and ``discount`` (1 for an unrated panel)."""
    # Month starts k = -1 .. months + 1 after the default month; the exact t filter below
    # keeps only 0 <= t <= months, the margin covers rounding at month boundaries.
    offsets = F.sequence(F.lit(-1), F.lit(months + 1))
    expanded = events.select("*", F.explode(offsets).alias("_k")).withColumn(
        "_month_start", F.add_months(F.trunc("dft_month", "month"), F.col("_k"))).drop("_k")
    # Spark sizes the expanded events as if they were not expanded and would broadcast them from the driver.
    paired = expanded.hint("merge").join(rows.withColumn("_month_start", F.trunc("month", "month")), [KEY, "_month_start"])
    paired = paired.withColumn("t", months_elapsed("dft_month", "month").cast("int")).filter(
        (F.col("month") >= F.col("dft_month")) & (F.col("t") >= 0) & (F.col("t") <= months))
    growth = F.lit(1.0) + F.greatest(F.col("_rate"), F.lit(0.0)) / 12
    discount = (F.when(F.col("t") == 0, F.lit(1.0)).when(F.col("_rate").isNotNull(), F.pow(growth, F.col("t")))
                if rated else F.lit(1.0))
    return paired.withColumn("discount", discount.cast("double"))


def workout_window(panel: DataFrame, months: int = 36) -> DataFrame:
    """The workout window rows (one per event and paired row)."""
    return in_window(default_events(panel), dated_rows(panel), months, "ann_rate" in panel.columns).select(*WINDOW_COLUMNS)


def _grouped_window(panel: DataFrame, months: int) -> DataFrame:
    """Default months paired with an account's recoveries, summed by month and rate before the join."""
    r = F.col("rcv_amt")
    rows = dated_rows(panel).groupBy(KEY, "month", "_rate").agg(
        F.sum(r).alias("cash"), F.count(F.lit(1)).alias("rows"),
        F.count_if(truthy(r > 0)).alias("positive"), F.count_if(truthy(r < 0)).alias("negative"))
    return in_window(default_months(panel), rows, months, "ann_rate" in panel.columns).withColumn("cash", F.col("cash") * F.col("events"))


def _recovery_rates(window: DataFrame, low: float, high: float) -> DataFrame:
    """eid, cohort, rate = sum(cash / discount) / first event's balance, trimmed to [low, high]."""
    pv = window.groupBy(KEY).agg(
        F.sum(F.when(F.col("discount").isNotNull(), F.col("cash") / F.col("discount"))).alias("pv"),
        F.min(F.struct("dft_month", "_earliest")).alias("_first"))
    rates = pv.select(KEY, F.col("_first.dft_month").alias("cohort"),
                      (F.col("pv") / F.col("_first._earliest.dft_bal")).alias("rate"))
    return rates.filter(truthy(F.col("rate").between(low, high)))


def summarize_rates(rates: DataFrame) -> DataFrame:
    """Per-cohort account count and mean rate, plus an overall row (cohort null) with percentiles."""
    rates = written(rates, "recovery-rates")  # one row per defaulted account, read several times
    cohorts = rates.groupBy("cohort").agg(F.count(F.lit(1)).alias("accounts"), F.avg("rate").alias("mean_rate"))
    cohorts = cohorts.select("cohort", "accounts", "mean_rate", *[
        F.lit(None).cast("double").alias(c) for c in ("median_rate", "p10", "p25", "p75", "p90")])
    overall = rates.agg(F.count(F.lit(1)).alias("accounts"), F.avg("rate").alias("mean_rate"))
    pct = exact_percentiles(rates, [], "rate", [0.5, 0.1, 0.25, 0.75, 0.9],
                            ["median_rate", "p10", "p25", "p75", "p90"]).drop("n")
    empty = rates.sparkSession.createDataFrame(
        [(None,) * 5], "median_rate double, p10 double, p25 double, p75 double, p90 double")
    pct = pct.unionByName(empty).agg(*[F.max(c).alias(c) for c in ("median_rate", "p10", "p25", "p75", "p90")])
    total = attach_totals(overall, pct).select(F.lit(None).cast("date").alias("cohort"), "accounts", "mean_rate",
                                               "median_rate", "p10", "p25", "p75", "p90")
    return cohorts.unionByName(total)


def workout_recovery(panel: DataFrame, months: int = 36, low: float = -0.5, high: float = 2.0) -> DataFrame:
    """Discounted post-default recovery rate per account, summarized by cohort and overall."""
    return summarize_rates(_recovery_rates(_grouped_window(panel, months), low, high))


def imputed_cash_flow(window: DataFrame) -> DataFrame:
    """Add ``cash``: the recovery when positive, else the balance reduction since the account's previous window row.

    Rows follow each other by month, default month, load time, balance, recovery and rate.
    The other events of a default month repeat a row right behind itself, so they add its
    recovery again but no reduction.
    """
    seq = with_previous(window, ["cur_amt"], month="month", order=["dft_month", "_row_ts", "cur_amt", "rcv_amt", "_rate"])
    reduction = F.coalesce(F.greatest(F.col("prev_cur_amt") - F.col("cur_amt"), F.lit(0.0)), F.lit(0.0))
    return seq.withColumn("cash", F.when(F.col("rcv_amt") > 0, F.col("rcv_amt") * F.col("events")).otherwise(reduction))


def workout_recovery_imputed(panel: DataFrame, months: int = 36, low: float = -0.5, high: float = 2.0) -> DataFrame:
    """Recovery rate where missing recoveries are imputed from balance reductions."""
    window = in_window(default_months(panel), dated_rows(panel), months, "ann_rate" in panel.columns)
    return summarize_rates(_recovery_rates(imputed_cash_flow(window), low, high))


def recovery_pattern(panel: DataFrame, months: int = 36) -> DataFrame:
    """Share of workout months with positive, zero (or missing) and negative recoveries, by cohort."""
    events = F.col("events")
    per = _grouped_window(panel, months).groupBy(KEY).agg(
        F.min("dft_month").alias("cohort"), F.sum(events * F.col("rows")).cast("double").alias("_rows"),
        F.sum(events * F.col("positive")).alias("positive"), F.sum(events * F.col("negative")).alias("negative"))
    zero = F.col("_rows") - F.col("positive") - F.col("negative")
    per = per.select("cohort", *[(share / F.col("_rows")).alias(name) for name, share in
                                 (("positive", F.col("positive")), ("zero", zero), ("negative", F.col("negative")))])
    shares = [F.avg(c).alias(c) for c in ("positive", "zero", "negative")]
    cohorts = per.groupBy("cohort").agg(*shares, F.count(F.lit(1)).alias("accounts"))
    overall = per.agg(*shares, F.count(F.lit(1)).alias("accounts")).select(
        F.lit(None).cast("date").alias("cohort"), "positive", "zero", "negative", "accounts")
    return cohorts.unionByName(overall)
