"""Null-safe predicates, month arithmetic and safe ratios.

Panel data is dirty: flags, amounts and dates are null on some rows.  The checks
follow one convention throughout: a comparison involving a null never counts as a
hit, and a ratio with a zero or null denominator is null rather than an error
(Spark runs with ANSI arithmetic, where ``x / 0`` raises).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Average days per month used to turn day differences into months.
DAYS_PER_MONTH = 30.44


def truthy(condition: Column) -> Column:
    """A predicate in which null counts as false."""
    return F.coalesce(condition, F.lit(False))


def is_one(c: Column | str) -> Column:
    """True where a 0/1 flag equals 1; false for 0 and null."""
    return truthy(F.col(c) == 1 if isinstance(c, str) else c == 1)


def not_one(c: Column | str) -> Column:
    """True where a flag is not 1, null included ("is not 1")."""
    return ~is_one(c)


def count_true(condition: Column) -> Column:
    """Aggregate: number of rows where ``condition`` is true (null is false)."""
    return F.count_if(truthy(condition))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as double, null when the denominator is 0 or null."""
    if isinstance(numerator, str) and isinstance(denominator, str):
        return F.expr(f"try_divide(CAST(`{numerator}` AS DOUBLE), CAST(`{denominator}` AS DOUBLE))")
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num.cast("double"), den.cast("double"))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Days from ``start`` to ``end`` (negative when end is earlier)."""
    return F.datediff(F.col(end) if isinstance(end, str) else end,
                      F.col(start) if isinstance(start, str) else start)


def months_elapsed(start: Column | str, end: Column | str, rounded: bool = True) -> Column:
    """Elapsed months as days / 30.44, rounded to the nearest integer unless told not to."""
    months = days_between(start, end) / F.lit(DAYS_PER_MONTH)
    return F.round(months, 0) if rounded else months


def month_from_yyyymm_sql(expr: str) -> str:
    """SQL for the first day of the month coded as the integer YYYYMM in ``expr``; null unless 1 <= MM <= 12."""
    year = f"floor(({expr}) / 100)"
    mon = f"(({expr}) - {year} * 100)"
    return (f"CASE WHEN {mon} BETWEEN 1 AND 12 AND {year} BETWEEN 1 AND 9999 "
            f"THEN make_date(CAST({year} AS INT), CAST({mon} AS INT), 1) END")


def normalize_month_sql(name: str, source_type: T.DataType) -> str:
    """SQL turning a reported-month column of any delivered type into a ``DateType`` month.

    Integers are YYYYMM; fractional numbers are rounded first; strings may be
    ``yyyyMM`` or ISO dates; dates and timestamps are kept as dates.  Anything
    unparseable becomes null.
    """
    c = f"`{name}`"
    if isinstance(source_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return month_from_yyyymm_sql(f"CAST({c} AS BIGINT)")
    if isinstance(source_type, (T.FloatType, T.DoubleType, T.DecimalType)):
        whole = f"CAST(CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN round(CAST({c} AS DOUBLE), 0) END AS BIGINT)"
        return month_from_yyyymm_sql(whole)
    if isinstance(source_type, T.StringType):
        text = f"trim({c})"
        digits = f"CAST(try_to_number({text}, '000000') AS BIGINT)"
        return (f"coalesce(CASE WHEN length({text}) = 6 THEN {month_from_yyyymm_sql(digits)} END, "
                f"try_to_date({text}, 'yyyy-MM-dd'))")
    if isinstance(source_type, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return f"CAST({c} AS DATE)"
    return "CAST(NULL AS DATE)"


def normalize_month(name: str, source_type: T.DataType) -> Column:
    """Column form of :func:`normalize_month_sql` for the column called ``name``."""
    return F.expr(normalize_month_sql(name, source_type))
