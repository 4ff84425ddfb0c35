"""Running totals over groups of any size.

A plain window holds a whole group in one task.  Here the rows are dealt out by ranges of
the order, each range is summed on its own, and the totals of the ranges before it are added.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelaudit.sources.storage import written


def running_totals(rows: DataFrame, group: list[str], order: str, values: list[str]) -> DataFrame:
    """``rows`` with ``<value>_so_far`` (this row included) and ``<value>_total`` of its group.

    ``order`` must be unique within a group; null group keys form a group of their own.
    The ranged rows are written once, because the bounds of ranges are sampled and could
    differ if a lost task were computed again.
    """
    ranged = written(rows.repartitionByRange(*group, order).withColumn("_range", F.spark_partition_id()), "running-totals")
    whole = Window.partitionBy(*group)
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy(*group, "_range").agg(*[F.sum(v).alias(v) for v in values]).select(
        *[F.col(g).alias(f"_of_{g}") for g in group], F.col("_range").alias("_of_range"),
        *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"_{v}_before") for v in values],
        *[F.sum(v).over(whole).alias(f"{v}_total") for v in values])
    within = Window.partitionBy(*group, "_range").orderBy(order)
    summed = ranged.select("*", *[F.sum(v).over(within).alias(f"_{v}_within") for v in values])
    same = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"_of_{g}")) for g in group], F.col("_range") == F.col("_of_range"))
    return summed.join(ranges, same).select(
        *rows.columns, *[(F.col(f"_{v}_before") + F.col(f"_{v}_within")).alias(f"{v}_so_far") for v in values],
        *[f"{v}_total" for v in values])
