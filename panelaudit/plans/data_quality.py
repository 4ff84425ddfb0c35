"""Column-quality checks: required columns, missing values, minima, row counts, outliers, types.

Every function takes the loaded panel ``P`` (see ``panelaudit.sources.panel``)
and, where the check depends on declared metadata, the variable dictionary.
Wide aggregates compute all columns in one scan and are unpivoted afterwards,
so a check over thirty columns is still a single pass over the panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelaudit.functions.columns import ratio, truthy
from panelaudit.operators.profiles import attach_totals, by_month, series_zscores, unpivot_wide
from panelaudit.operators.quantiles import exact_percentiles
from panelaudit.operators.summaries import ROWS, dated, is_monthly, merged, monthly, panel_columns
from panelaudit.sources.tables import Variable

# Columns whose nulls are expected (only defaulting accounts carry them).
MISSING_RATE_SKIPPED = ("fwd_amt", "mos_to_evt")
# Variables monitored for monthly mean anomalies.
SERIES_VARIABLES = ("fl_close", "fl_wo", "rcv_amt", "cur_amt", "past_d")
# Dictionary classes never screened for outliers.
OUTLIER_SKIPPED_CLASSES = ("Status", "Derived", "ID")

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _is_numeric(panel: DataFrame, column: str) -> bool:
    return isinstance(panel.schema[column].dataType, _NUMERIC)


def _spark(panel: DataFrame) -> SparkSession:
    return panel.sparkSession


def required_columns(panel: DataFrame, dictionary: dict[str, Variable]) -> DataFrame:
    """Required dictionary variables absent from the panel, each a High finding."""
    rows = [(v.name, "High") for v in dictionary.values() if v.required and v.name not in panel.columns]
    return _spark(panel).createDataFrame(rows, "variable string, impact string")


def profiled_variables(panel: DataFrame, dictionary: dict[str, Variable]) -> list[str]:
    """Panel columns that are dictionary variables, minus those whose nulls are expected."""
    return [c for c in panel_columns(panel) if c in dictionary and c not in MISSING_RATE_SKIPPED]


def _nulls(summary: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Long form of a monthly or merged summary: keys, rows, variable and its nulls."""
    wide = summary.select(*keys, F.col(ROWS).alias("rows"), *[(F.col(ROWS) - F.col(f"n_{c}")).alias(c) for c in cols])
    return unpivot_wide(wide, [*keys, "rows"], cols, "variable", "nulls")


def missing_rate(panel: DataFrame, dictionary: dict[str, Variable], threshold: float = 0.05) -> DataFrame:
    """Null count and rate of each variable over all rows; fired above ``threshold``."""
    cols = profiled_variables(panel, dictionary)
    rate = ratio("nulls", "rows")
    return _nulls(merged(monthly(panel, cols)), [], cols).select(
        "variable", F.col("nulls").cast("bigint"), rate.alias("rate"), truthy(rate > threshold).alias("fired"))


def missing_matrix(panel: DataFrame, dictionary: dict[str, Variable]) -> DataFrame:
    """Null rate of every profiled variable in every month (the heat-map data)."""
    cols = profiled_variables(panel, dictionary)
    long = _nulls(dated(monthly(panel, cols)), ["month"], cols)
    return long.select("variable", "month", "rows", ratio("nulls", "rows").alias("rate"))


def declared_minima(panel: DataFrame, dictionary: dict[str, Variable]) -> dict[str, float]:
    """Minimum of each numeric panel variable whose declared minimum is 0 or more."""
    return {c: float(dictionary[c].min_value) for c in panel.columns
            if c in dictionary and dictionary[c].min_value is not None and dictionary[c].min_value >= 0 and _is_numeric(panel, c)}


def below_minimum(panel: DataFrame, dictionary: dict[str, Variable]) -> DataFrame:
    """Values under the declared minimum, for numeric variables whose minimum is 0 or more."""
    cols = [c[4:] for c in panel.columns if c.startswith("low_")] if is_monthly(panel) else list(declared_minima(panel, dictionary))
    least = {c: float(dictionary[c].min_value) for c in cols}
    wide = merged(monthly(panel, minima=least)).select(ROWS, *[F.col(f"low_{c}").alias(c) for c in cols])
    long = unpivot_wide(wide, [ROWS], cols, "variable", "count")
    minima = _spark(panel).createDataFrame(list(least.items()), "variable string, min_value double")
    return (long.join(F.broadcast(minima), "variable")
            .select("variable", "min_value", F.col("count").cast("bigint"),
                    ratio("count", ROWS).alias("rate"), (F.col("count") > 0).alias("fired")))


def record_count_trend(panel: DataFrame) -> DataFrame:
    """Rows per observed month, repeated rows counted each time."""
    return dated(monthly(panel)).select("month", F.col(ROWS).alias("rows"))


def record_count_drop(panel: DataFrame, threshold: float = 0.10) -> DataFrame:
    """Months whose row count fell by more than ``threshold`` against the previous present month."""
    trend = record_count_trend(panel)
    w = Window.partitionBy(F.lit(0)).orderBy("month")
    steps = (trend.withColumn("prev_rows", F.lag("rows").over(w))
             .withColumn("change", ratio(F.col("rows") - F.col("prev_rows"), F.col("prev_rows"))))
    return (steps.filter(F.col("change") < -threshold)
            .select("month", "prev_rows", "rows", "change", F.lit("High").alias("impact")))


def outlier_candidates(panel: DataFrame, dictionary: dict[str, Variable]) -> list[str]:
    """Numeric, non-enumerated variables of a screened class."""
    return [c for c in panel.columns
            if c in dictionary and _is_numeric(panel, c)
            and dictionary[c].var_class not in OUTLIER_SKIPPED_CLASSES
            and dictionary[c].valid_values is None]


def _long_values(panel: DataFrame, cols: list[str]) -> DataFrame:
    return unpivot_wide(panel.select(*[F.col(c).cast("double").alias(c) for c in cols]),
                        [], cols, "variable", "x").filter(F.col("x").isNotNull())


def outliers_iqr(panel: DataFrame, dictionary: dict[str, Variable], k: float = 3.0,
                 min_values: int = 10, threshold: float = 0.001) -> DataFrame:
    """Values outside ``[q1 - k*iqr, q3 + k*iqr]`` per screened variable."""
    cols = outlier_candidates(panel, dictionary)
    rows = panel.agg(F.count(F.lit(1)).alias("_rows"))
    long = _long_values(panel, cols)
    quart = exact_percentiles(long, ["variable"], "x", [0.25, 0.75], ["q1", "q3"])
    bounds = (quart.filter((F.col("n") >= min_values) & (F.col("q3") - F.col("q1") != 0))
              .withColumn("iqr", F.col("q3") - F.col("q1"))
              .withColumn("lower", F.col("q1") - k * F.col("iqr"))
              .withColumn("upper", F.col("q3") + k * F.col("iqr")))
    counted = (long.join(F.broadcast(bounds.select("variable", "lower", "upper")), "variable")
               .groupBy("variable").agg(
                   F.count_if((F.col("x") < F.col("lower")) | (F.col("x") > F.col("upper"))).alias("count"),
                   F.min("x").alias("min"), F.max("x").alias("max")))
    out = attach_totals(bounds.join(counted, "variable"), rows)
    rate = ratio("count", "_rows")
    return out.select("variable", "q1", "q3", "lower", "upper", "count", rate.alias("rate"),
                      "min", "max", truthy(rate >= threshold).alias("fired"))


def outliers_zscore(panel: DataFrame, dictionary: dict[str, Variable], z: float = 3.0,
                    min_values: int = 10, threshold: float = 0.001) -> DataFrame:
    """Values more than ``z`` sample standard deviations from the mean per screened variable."""
    cols = outlier_candidates(panel, dictionary)
    rows = panel.agg(F.count(F.lit(1)).alias("_rows"))
    long = _long_values(panel, cols)
    stats = (long.groupBy("variable").agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"),
                                          F.stddev_samp("x").alias("sd"))
             .filter((F.col("n") >= min_values) & truthy(F.col("sd") != 0)))
    counted = (long.join(F.broadcast(stats.select("variable", "mean", "sd")), "variable")
               .groupBy("variable").agg(
                   F.count_if(F.abs((F.col("x") - F.col("mean")) / F.col("sd")) > z).alias("count")))
    out = attach_totals(stats.join(counted, "variable"), rows)
    rate = ratio("count", "_rows")
    return out.select("variable", "mean", "sd", "count", rate.alias("rate"),
                      truthy(rate >= threshold).alias("fired"))


def type_mismatch(panel: DataFrame, dictionary: dict[str, Variable]) -> DataFrame:
    """Variables whose loaded type does not suit their class (dates must be dates, others numeric)."""
    rows = []
    for f in panel.schema.fields:
        var = dictionary.get(f.name)
        if var is None or var.var_class == "ID":
            continue
        if var.var_class == "Date":
            if not isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)):
                rows.append((f.name, "datetime", f.dataType.simpleString().lower()))
        elif not isinstance(f.dataType, _NUMERIC + (T.BooleanType,)):
            rows.append((f.name, "numeric", f.dataType.simpleString().lower()))
    return _spark(panel).createDataFrame(rows, "variable string, expected string, actual string")


def series_anomaly(panel: DataFrame, variables=SERIES_VARIABLES, z: float = 2.5, min_months: int = 4) -> DataFrame:
    """Months whose mean of a monitored variable is more than ``z`` deviations from the mean of monthly means."""
    cols = [c for c in variables if c in panel_columns(panel)]
    wide = dated(monthly(panel, cols)).select("month", *[ratio(f"sum_{c}", f"n_{c}").alias(c) for c in cols])
    long = unpivot_wide(wide, ["month"], cols, "variable", "mean").filter(F.col("mean").isNotNull())
    scored = series_zscores(long, "mean", by=["variable"], min_points=min_months)
    return (scored.filter(truthy(F.abs("z") > z))
            .select("variable", "month", "mean", "z"))


def _whole_rows(panel: DataFrame) -> DataFrame:
    """Distinct whole rows with their multiplicity ``_copies`` (nulls compare equal)."""
    return panel.groupBy(*panel.columns).agg(F.count(F.lit(1)).alias("_copies"))


def panel_profile(panel: DataFrame, dictionary: dict[str, Variable]) -> DataFrame:
    """Size, dictionary coverage and repeated keys of the loaded panel (one row)."""
    mapped = sum(1 for v in dictionary if v in panel.columns)
    whole = _whole_rows(panel)
    keys = (whole.groupBy("eid", "rpt_mth").agg(F.sum("_copies").alias("_rows"))
            .agg(F.count_if(F.col("rpt_mth").isNotNull() & (F.col("_rows") > 1)).alias("duplicate_keys")))
    sizes = whole.agg(F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows"),
                      F.count(F.lit(1)).alias("_distinct"))
    spread = panel.agg(F.count_distinct("rpt_mth").alias("months"), F.count_distinct("eid").alias("accounts"))
    out = attach_totals(attach_totals(sizes, spread), keys)
    return out.select("rows", F.lit(len(panel.columns)).cast("bigint").alias("columns"), "months", "accounts",
                      F.lit(mapped).cast("bigint").alias("mapped"),
                      F.lit(len(dictionary) - mapped).cast("bigint").alias("missing"),
                      "duplicate_keys", (F.col("rows") - F.col("_distinct")).alias("duplicate_rows"))


def duplicate_keys(panel: DataFrame) -> DataFrame:
    """Account-month keys held by two or more rows, with their distinct rows and load times."""
    whole = _whole_rows(panel.filter(F.col("rpt_mth").isNotNull()))
    per = whole.groupBy("eid", "rpt_mth").agg(
        F.sum("_copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.min("load_ts").alias("first_load"), F.max("load_ts").alias("last_load"))
    return per.filter(F.col("rows") >= 2)


def largest_account(panel: DataFrame) -> DataFrame:
    """One row, one column ``eid``: the account holding the most rows (lowest id on a tie).

    Rows are counted per account with a map-side partial count, so even an
    account holding a third of the panel costs one small row per task.
    """
    counts = panel.filter(F.col("eid").isNotNull()).groupBy("eid").agg(F.count(F.lit(1)).alias("_rows"))
    return counts.agg(F.max_by("eid", F.struct("_rows", (-F.col("eid")).alias("_lower_id"))).alias("eid"))


def suspense_share(panel: DataFrame, account: int | None = None) -> DataFrame:
    """Rows and balance held by the suspense account in each month, against the month's totals.

    A suspense account collects records that matched no real account, so its rows
    and balances enter every monthly rate.  ``account`` names it; by default it
    is the account holding the most rows of the panel, found by a scalar
    subquery that Spark evaluates once.  Rows without a month are left out; an
    all-null balance sums to 0.
    """
    suspense = F.lit(account).cast("bigint") if account is not None else largest_account(panel).scalar()
    held = truthy(F.col("eid") == suspense)
    per = by_month(panel,
                   F.count(F.lit(1)).alias("rows"),
                   F.count_if(held).alias("account_rows"),
                   F.coalesce(F.sum("cur_amt"), F.lit(0.0)).alias("balance"),
                   F.coalesce(F.sum(F.when(held, F.col("cur_amt"))), F.lit(0.0)).alias("account_balance"))
    return per.select("month", suspense.alias("account"), "rows", "account_rows",
                      ratio("account_rows", "rows").alias("row_share"), "balance", "account_balance",
                      ratio("account_balance", "balance").alias("balance_share"))


def unmatched_share(panel: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Rows and balance of records delivered apart because they matched no account, against all, by month."""
    both = panel.select("rpt_mth", "cur_amt", F.lit(False).alias("_apart")).unionByName(
        unmatched.select("rpt_mth", "cur_amt", F.lit(True).alias("_apart")))
    per = by_month(both, F.count_if("_apart").alias("suspense_rows"), F.count(F.lit(1)).alias("total_rows"),
                   F.coalesce(F.sum(F.when(F.col("_apart"), F.col("cur_amt"))), F.lit(0.0)).alias("suspense_balance"),
                   F.coalesce(F.sum("cur_amt"), F.lit(0.0)).alias("total_balance"))
    return per.select("month", "suspense_rows", "total_rows", ratio("suspense_rows", "total_rows").alias("row_share"),
                      "suspense_balance", "total_balance", ratio("suspense_balance", "total_balance").alias("balance_share"))


def late_arrivals(panel: DataFrame, expected_lag: int = 1) -> DataFrame:
    """Rows per reported month by when they were loaded, against the usual delivery lag.

    A row is normally extracted ``expected_lag`` calendar months after the month
    it reports; later rows arrived late (and change that month's counts after it
    was first validated), earlier ones were loaded before their month closed.
    Rows without a load time are counted as unknown.  One aggregate per month.
    """
    loaded = F.year("load_ts") * 12 + F.month("load_ts")
    delay = loaded - (F.year("rpt_mth") * 12 + F.month("rpt_mth")) - F.lit(expected_lag)
    per = by_month(panel.select("rpt_mth", delay.alias("_late_by")),
                   F.count(F.lit(1)).alias("rows"),
                   F.count_if(F.col("_late_by") == 0).alias("on_time"),
                   F.count_if(F.col("_late_by") > 0).alias("late_rows"),
                   F.count_if(F.col("_late_by") < 0).alias("early_rows"),
                   F.count_if(F.col("_late_by").isNull()).alias("unknown_rows"),
                   F.max(F.when(F.col("_late_by") > 0, F.col("_late_by"))).alias("max_months_late"))
    return per.select("month", "rows", "on_time", "late_rows", "early_rows", "unknown_rows",
                      ratio("late_rows", "rows").alias("late_share"), "max_months_late")
