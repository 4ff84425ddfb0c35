"""Column expressions shared by the checks."""

from panelaudit.functions.columns import (
    count_true,
    days_between,
    is_one,
    month_from_yyyymm_sql,
    months_elapsed,
    normalize_month,
    normalize_month_sql,
    not_one,
    ratio,
    truthy,
)

__all__ = [
    "count_true",
    "days_between",
    "is_one",
    "month_from_yyyymm_sql",
    "months_elapsed",
    "normalize_month",
    "normalize_month_sql",
    "not_one",
    "ratio",
    "truthy",
]
