"""Exact and approximate quantiles per group, with bounded memory.

Spark's exact ``percentile`` keeps every distinct value of a group in one task,
which does not survive a month of a very large panel.  ``exact_percentiles``
searches by rank instead:

1. ``percentile_approx`` brackets each wanted order statistic: with relative
   error ``1/accuracy`` the values at ``p -/+ margin`` bound the exact rank.
2. One aggregate keeps each distinct value inside a bracket with its count, and
   everything between two brackets as one cell with its count.  A row is counted
   once, however many percentiles are wanted.
3. Running counts over those cells give the order statistics.  Where a group may have
   more than ``CELLS_IN_ONE_TASK`` cells, they are dealt out by ranges of the value
   (``running_totals``), so that no task sorts them all.

The result equals linear interpolation between order statistics (the default of
NumPy, pandas and Spark's ``percentile``).  If a bracket ever missed its rank the
job fails with an explicit error instead of returning a wrong value.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelaudit.operators.running import running_totals

DEFAULT_ACCURACY = 10_000
CELLS_IN_ONE_TASK = 1_000_000


def _q(name: str) -> str:
    return f"`{name}`"


def _as_literals(groups: pa.Table, size: int) -> list[str]:
    """The single row of a global aggregate as constants; an empty group has ``size`` bounds that nothing meets."""
    n, bounds = groups["n"][0].as_py(), groups["_b"][0].as_py() or [0.0] * size
    return [f"{n}L AS n", f"CAST(array({', '.join(map(repr, bounds))}) AS array<double>) AS _b"]


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                      names: Sequence[str] | None = None, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Exact linearly interpolated percentiles of non-null ``value`` per ``keys`` group.

    Returns ``keys`` plus ``n``, the number of non-null values, and one double
    column per probability (``names``, default ``p<prob>``).  Groups with no value
    are absent.  The keys must be bounded by the calendar or the configuration
    (months, score segments, variables): one row per group goes through the driver.
    """
    keys = list(keys)
    names = list(names) if names is not None else [f"p{p}" for p in probs]
    margin = 4.0 / accuracy
    kq = [_q(k) for k in keys]
    vals = df.selectExpr(*kq, f"CAST({_q(value)} AS DOUBLE) AS _v").filter("_v IS NOT NULL")
    bounds = [b for p in probs for b in (max(0.0, p - margin), min(1.0, p + margin))]
    stats = vals.groupBy(*keys).agg(
        F.expr("count(1)").alias("n"),
        F.expr(f"percentile_approx(_v, array({', '.join(repr(float(b)) for b in bounds)}), {accuracy})").alias("_b"))
    groups = stats.toArrow()
    stats = df.sparkSession.createDataFrame(groups)
    located = vals.join(F.broadcast(stats), keys) if keys else vals.selectExpr("*", *_as_literals(groups, len(bounds)))

    # The input is scanned twice; a value derived from a floating-point sum can differ
    # in its last bits between scans, so each bound moves outwards by a relative 1e-9.
    low = [f"_b[{2 * i}] - 1e-9 * greatest(abs(_b[{2 * i}]), 1.0)" for i in range(len(probs))]
    high = [f"_b[{2 * i + 1}] + 1e-9 * greatest(abs(_b[{2 * i + 1}]), 1.0)" for i in range(len(probs))]
    inside = " OR ".join(f"_v BETWEEN {lo} AND {hi}" for lo, hi in zip(low, high))
    passed = " + ".join(f"CAST(_v > {hi} AS INT)" for hi in high)
    cells = (located.selectExpr(*kq, "n", "_v", f"CASE WHEN {inside} THEN _v END AS _kept", f"{passed} AS _passed")
             .groupBy(*keys, "n", "_kept", "_passed").agg(F.count("*").alias("c"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")))
    return percentiles_of_cells(cells, keys, probs, names, 2 * margin * len(probs) * (pc.max(groups["n"]).as_py() or 0))


def percentiles_of_cells(cells: DataFrame, keys: Sequence[str], probs: Sequence[float], names: Sequence[str], most: float) -> DataFrame:
    """Exact percentiles of counted values.

    ``cells`` has the group's ``keys`` and size ``n``, and per cell the count ``c`` of the
    values from ``_lo`` to ``_hi``; cells don't overlap.  ``most`` bounds the cells of a group.
    """
    if most > CELLS_IN_ONE_TASK:
        ranked = running_totals(cells, list(keys), "_lo", ["c"])
    else:
        ranked = cells.withColumn("c_so_far", F.sum("c").over(Window.partitionBy(*keys).orderBy("_lo")))

    def position(p: float) -> str:
        """0-based rank; one that float noise moved off an integer is snapped back, so an edge equal to a value stays so."""
        raw = f"CAST({float(p)!r} AS DOUBLE) * (n - 1)"
        return f"CASE WHEN abs({raw} - round({raw})) < 1e-9 THEN round({raw}) ELSE {raw} END"

    def at(rank: str) -> str:
        """The value at a rank: a cell between brackets only knows its first and last one."""
        return (f"max(CASE WHEN {rank} >= c_so_far - c AND {rank} < c_so_far THEN "
                f"CASE WHEN _lo = _hi OR {rank} = c_so_far - c THEN _lo WHEN {rank} = c_so_far - 1 THEN _hi END END)")

    wanted = [position(p) for p in probs]
    picked = ranked.groupBy(*keys, "n").agg(*[F.expr(at(f"{side}({pos})")).alias(f"_{side}{i}") for i, pos in enumerate(wanted) for side in ("floor", "ceil")])
    return picked.selectExpr(*map(_q, keys), "n", *[
        f"CASE WHEN _floor{i} IS NULL OR _ceil{i} IS NULL THEN CAST(raise_error('quantile bracket missed its rank') AS DOUBLE) "
        f"ELSE _floor{i} + ({pos} - floor({pos})) * (_ceil{i} - _floor{i}) END AS {_q(name)}" for i, (pos, name) in enumerate(zip(wanted, names))])


def exact_median(df: DataFrame, keys: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Exact median (mean of the two middle values when their number is even)."""
    return exact_percentiles(df, keys, value, [0.5], [name])


def approx_percentiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                       names: Sequence[str], accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One-pass approximate percentiles; each is a value of the group within ``n/accuracy`` ranks."""
    agg = df.groupBy(*keys).agg(
        F.count(value).alias("n"),
        F.percentile_approx(value, list(probs), accuracy).alias("_q"),
    )
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])
