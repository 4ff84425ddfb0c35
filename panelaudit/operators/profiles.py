"""Monthly profiles and z-score anomalies over small per-month series.

A monthly profile is a ``groupBy`` on the month with partial aggregation, so
only one small row per month and task crosses the network.  Series statistics
(mean and sample deviation of monthly values) then run on that month-sized
result, where a window over a handful of series is cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelaudit.functions.columns import ratio

MONTH = "rpt_mth"


def by_month(panel: DataFrame, *aggs: Column, month: str = MONTH) -> DataFrame:
    """Aggregate per non-null month; the month comes out as ``month``."""
    return (panel.filter(F.col(month).isNotNull())
            .groupBy(F.col(month).alias("month")).agg(*aggs))


def unpivot_wide(wide: DataFrame, ids: Sequence[str], columns: Sequence[str],
                 name: str = "variable", value: str = "value") -> DataFrame:
    """Long form of a wide aggregate: one row per id and listed column."""
    if not columns:
        return wide.select(*ids, F.lit(None).cast("string").alias(name),
                           F.lit(None).cast("double").alias(value)).limit(0)
    return wide.unpivot(list(ids), list(columns), name, value)


def series_zscores(series: DataFrame, value: str, by: Sequence[str] = (), min_points: int = 1) -> DataFrame:
    """Add ``overall_mean``, ``overall_sd``, ``points`` and ``z`` per series.

    ``series`` has one row per point (a month) and series key ``by``.  Points with
    a null value do not count.  Series with fewer than ``min_points`` points are
    removed; ``z`` is null when the sample deviation is 0 or undefined.
    """
    w = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    out = (series.withColumn("overall_mean", F.avg(value).over(w))
           .withColumn("overall_sd", F.stddev_samp(value).over(w))
           .withColumn("points", F.count(value).over(w)))
    out = out.filter(F.col("points") >= min_points)
    return out.withColumn("z", ratio(F.col(value) - F.col("overall_mean"),
                                     F.when(F.col("overall_sd") != 0, F.col("overall_sd"))))


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate (``totals``) to every row of ``df``.

    ``totals`` must be a global aggregate, so it has exactly one row.  Its columns
    travel as one struct-valued scalar subquery, evaluated once and read as a
    constant by every task: no join, and no row of ``df`` is duplicated.
    """
    packed = totals.select(F.struct(*totals.columns).alias("_totals")).scalar()
    return df.select("*", packed.alias("_totals")).select(*df.columns, "_totals.*")

