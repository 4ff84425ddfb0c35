"""What credit-loss models need from account histories: exits, recoveries, exposures and expected losses.

All reports read the model-ready rows (one current row per account and month), so an
account's history is bounded by the calendar and windows over one account stay small.
Everything after the first aggregate has a row per month, age or cohort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelaudit.functions.columns import is_one, months_elapsed, ratio, truthy
from panelaudit.plans.model_panel import clean_rows, month_number
from panelaudit.plans.scores import ORIGINATION_SCORE, score_calibration
from panelaudit.sources.storage import written

WORKOUT_MONTHS = 36
_MOVES = ("entered", "returned", "ended", "paused", "unreported", "charged_off", "repaid", "increased")


def _everything() -> WindowSpec:
    """All rows of a table with a row per month, age or cohort."""
    return Window.partitionBy(F.lit(1))


def _zero(amount: Column | str) -> Column:
    return F.coalesce(amount, F.lit(0.0))


def _new_default() -> Column:
    return is_one("new_evt") & truthy(F.col("fwd_amt") > 0)


def balance_rollforward(panel: DataFrame) -> DataFrame:
    """Each month's change in balance, split by what happened to the accounts.

    A row accounts for its own month, and for the next month if the account has no row there.
    Null balances count as 0.  Months without a previous month in the panel are left out.
    """
    history = Window.partitionBy("eid").orderBy("m")
    rows = clean_rows(panel).select("eid", month_number("rpt_mth").alias("m"), F.col("cur_amt").alias("balance"), is_one("fl_wo").alias("off"))
    before, after = F.lag("m").over(history), F.lead("m").over(history)
    rows = rows.select("m", "balance", "off", before.alias("before"), after.alias("after"), F.lag("balance").over(history).alias("previous"))
    stayed = truthy(F.col("before") == F.col("m") - 1)
    balance = _zero("balance")
    change = balance - F.when(stayed, _zero("previous")).otherwise(0.0)
    move = (F.when(F.col("before").isNull(), "entered").when(~stayed, "returned").when(F.col("balance").isNull() | F.col("previous").isNull(), "unreported")
            .when(F.col("off"), "charged_off").when(change < 0, "repaid").otherwise("increased"))
    gone = F.when(F.col("after").isNull(), "ended").when(F.col("after") > F.col("m") + 1, "paused")
    effects = F.array(F.struct(F.col("m").alias("m"), move.alias("move"), change.alias("change"), balance.alias("closing"), F.lit(None).cast("double").alias("opening")),
                      F.struct((F.col("m") + 1).alias("m"), gone.alias("move"), (-balance).alias("change"), F.lit(None).cast("double").alias("closing"), balance.alias("opening")))
    months = rows.select(F.inline(effects)).groupBy("m").agg(
        F.sum("opening").alias("opening"), *[_zero(F.sum(F.when(F.col("move") == name, F.col("change")))).alias(name) for name in _MOVES], F.sum("closing").alias("closing"))
    month = F.make_date(F.floor((F.col("m") - 1) / 12).cast("int"), (F.col("m") - 1) % 12 + 1, F.lit(1))
    return months.filter("opening is not null and closing is not null").select(month.alias("month"), "opening", *_MOVES, "closing")


def lifetime_exit_rates(panel: DataFrame) -> DataFrame:
    """Share of loans defaulted, closed and still open by age, from accounts observed for part of their life.

    An account counts at the ages after its first row, up to its exit or last row.  Accounts
    without an opening date, with rows before it, or already out in their first row are left out.
    """
    closed = is_one("fl_close")
    defaulted = is_one("fl_evt") | is_one("fl_wo")
    m = month_number("rpt_mth")
    accounts = clean_rows(panel).groupBy("eid").agg(
        month_number(F.max_by("dt_start", F.when(F.col("dt_start").isNotNull(), F.col("rpt_mth")))).alias("start"),
        F.min(m).alias("first"), F.max(m).alias("last"),
        F.min(F.when(defaulted | closed, F.struct(m.alias("m"), defaulted.alias("defaulted")))).alias("exit"))
    accounts = accounts.filter((F.col("first") >= F.col("start")) & ~truthy(F.col("exit.m") == F.col("first")))
    first, end = F.col("first") - F.col("start"), F.coalesce("exit.m", "last") - F.col("start")
    out = F.col("exit.defaulted")

    def event(age: Column, joins: int, defaults: Column, closures: Column) -> Column:
        return F.struct(age.alias("age"), F.lit(joins).alias("joins"), truthy(defaults).cast("int").alias("defaulted"), truthy(closures).cast("int").alias("closed"))

    no = F.lit(False)
    events = accounts.select(F.inline(F.array(event(first + 1, 1, no, no), event(end + 1, -1, no, no), event(end, 0, out, ~out))))
    ages = events.groupBy("age").agg(*[F.sum(c).alias(c) for c in ("joins", "defaulted", "closed")])
    every = ages.agg(F.min("age").alias("low"), F.max("age").alias("high")).filter("low is not null").select(F.explode(F.sequence("low", "high")).alias("age"))
    by_age = _everything().orderBy("age")
    ages = every.join(ages, "age", "left").na.fill(0).withColumn("at_risk", F.sum("joins").over(by_age)).filter("at_risk > 0")
    stays = ratio(F.col("at_risk") - F.col("defaulted") - F.col("closed"), F.col("at_risk"))
    so_far = by_age.rowsBetween(Window.unboundedPreceding, -1)
    ages = ages.withColumn("stays", stays).withColumn("open", F.coalesce(F.product("stays").over(so_far), F.lit(1.0)))
    share = {c: F.sum(F.col("open") * F.col(c) / F.col("at_risk")).over(by_age) for c in ("defaulted", "closed")}
    ages = ages.withColumn("default_share", share["defaulted"]).withColumn("closed_share", share["closed"])
    return ages.select("age", "at_risk", "defaulted", "closed", (1 - F.col("default_share") - F.col("closed_share")).alias("open_share"), "default_share", "closed_share")


def _recovery_development(rows: DataFrame, months: int) -> DataFrame:
    default = F.min(F.when(_new_default(), F.struct("rpt_mth", "fwd_amt"))).over(Window.partitionBy("eid"))
    dated = rows.select("rpt_mth", "rcv_amt", "ann_rate", default.alias("default"))
    age = month_number("rpt_mth") - month_number("default.rpt_mth")
    t = months_elapsed("default.rpt_mth", "rpt_mth")
    discount = F.when(t == 0, 1.0).otherwise(F.pow(1 + F.greatest("ann_rate", F.lit(0.0)) / 12, t))
    discount = F.when((t == 0) | F.col("ann_rate").isNotNull(), discount)
    # Rows outside a workout have no age; they only tell the panel's latest month.
    cells = dated.groupBy(F.trunc("default.rpt_mth", "month").alias("cohort"), F.when(age.between(0, months), age).alias("age")).agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("default.fwd_amt").alias("exposure"), _zero(F.sum(F.col("rcv_amt") / discount)).alias("cash"), F.max("rpt_mth").alias("latest"))
    cells = written(cells.withColumn("latest", F.max("latest").over(_everything())), "recovery-cells")
    # Every defaulted account has a row at age 0, the default itself.
    grid = cells.filter("age = 0").select("cohort", "accounts", "exposure", "latest", F.explode(F.sequence(F.lit(0), F.lit(months))).alias("age"))
    grid = grid.join(cells.select("cohort", "age", "cash"), ["cohort", "age"], "left")
    grid = grid.withColumn("estimated", month_number("latest") - month_number("cohort") < F.col("age"))
    of_age = Window.partitionBy("age")
    known = [F.sum(F.when(~F.col("estimated"), _zero(c))).over(of_age) for c in ("cash", "exposure")]
    increment = F.when(F.col("estimated"), _zero(ratio(*known))).otherwise(_zero("cash") / F.col("exposure"))
    total = F.sum("increment").over(Window.partitionBy("cohort").orderBy("age"))
    return grid.withColumn("increment", increment).select("cohort", "age", "accounts", "exposure", total.alias("recovery_rate"), "estimated")


def recovery_development(panel: DataFrame, months: int = WORKOUT_MONTHS) -> DataFrame:
    """Discounted recoveries so far by default month and months since, as a share of the balance at default.

    Each account counts with its first default.  Ages that a cohort hasn't reached yet are
    ``estimated``: they add what all cohorts that did reach them recovered there.
    """
    return _recovery_development(clean_rows(panel), months)


def credit_conversion_factors(panel: DataFrame, months: int = 12) -> DataFrame:
    """Share of the limit unused ``months`` before default that was drawn by then, per default.

    Defaults without a sound row at exactly that distance are left out.  The factor is null
    where a value is missing or nothing was unused; it isn't limited to 0 to 1.
    """
    rows = clean_rows(panel).withColumn("m", month_number("rpt_mth"))
    earlier = F.first(F.struct("fl_evt", "max_lim", "cur_amt")).over(Window.partitionBy("eid").orderBy("m").rangeBetween(-months, -months))
    found = rows.withColumn("earlier", earlier).filter(_new_default() & (F.col("earlier.fl_evt") == 0)).select(
        "eid", F.col("rpt_mth").alias("default_month"), F.col("earlier.max_lim").alias("limit_before"), F.col("earlier.cur_amt").alias("balance_before"),
        F.col("fwd_amt").alias("default_balance"))
    unused = F.col("limit_before") - F.col("balance_before")
    return found.withColumn("factor", F.when(unused > 0, ratio(F.col("default_balance") - F.col("balance_before"), unused)))


def expected_credit_loss(panel: DataFrame, months: int = WORKOUT_MONTHS, cutoff: float = 6) -> DataFrame:
    """Exposure, default probability, loss rate and their product for each open loan of the latest month.

    Loans in default have probability 1, others that of their score: the origination score
    up to ``cutoff`` months on book, then the behaviour score.  Without a usable score the
    overall default rate applies.  The loss rate is what past defaults didn't recover.
    """
    rows = written(clean_rows(panel), "model-ready-rows")
    calibration = written(score_calibration(panel), "score-calibration")
    recovered = _recovery_development(rows, months).filter(F.col("age") == months).agg(
        ratio(F.sum(F.col("recovery_rate") * F.col("exposure")), F.sum("exposure")).alias("recovered"))
    overall = calibration.agg(ratio(F.sum("bads"), F.sum("rows")).alias("overall"))
    # The probability falls in steps, each from its lowest score on; a fit has few of them.
    steps = calibration.groupBy("score_name", "pd").agg(F.min("score").alias("score"))
    steps = steps.groupBy("score_name").agg(F.array_sort(F.collect_list(F.struct("score", "pd"))).alias("steps"))

    score_name = F.when(F.col("mos_bk") < cutoff, ORIGINATION_SCORE).when(F.col("mos_bk") >= cutoff, "sc_curr")
    latest = rows.select("eid", "rpt_mth", "cur_amt", "fl_evt", "fl_close", "fl_wo", score_name.alias("score_name"),
                         F.when(F.col("mos_bk") < cutoff, F.col("sc_orig")).otherwise(F.col("sc_curr")).alias("score"))
    latest = latest.filter((F.col("rpt_mth") == rows.agg(F.max("rpt_mth")).scalar()) & (F.col("fl_close") == 0) & (F.col("fl_wo") == 0))
    reached = F.filter("steps", lambda s: s["score"] <= F.col("score"))
    of_score = F.when(F.col("score").isNotNull(), F.coalesce(F.try_element_at(reached, F.lit(-1)), F.try_element_at("steps", F.lit(1)))["pd"])
    pd = F.when(is_one("fl_evt"), 1.0).otherwise(F.coalesce(of_score, overall.scalar()))
    lost = 1 - recovered.scalar()
    loss_rate = F.when(lost < 0, 0.0).when(lost > 1, 1.0).otherwise(lost)
    # One row per score on this side, so Spark's own size check broadcasts it.
    loans = latest.join(written(steps, "score-steps"), "score_name", "left").select(
        "eid", F.greatest(_zero("cur_amt"), F.lit(0.0)).alias("exposure"), pd.alias("pd"), loss_rate.alias("loss_rate"))
    return loans.withColumn("expected_loss", F.col("exposure") * F.col("pd") * F.col("loss_rate"))
