"""Previous-row values along each account's history, without a hot-account task.

Transition checks (a flag going from 1 back to 0, a term that grows, a limit
that jumps) compare a row with the row before it in the account's history,
ordered by month and then load time.  A window partitioned by account alone puts
an account's whole history in one task; a suspense account that collects a large
share of all rows would then stall the job.

``with_previous`` scans ranges of rows instead.  All rows are dealt out by ranges of
account, month and order, so even a single busy day of one account spreads over
several ranges.  Each range finds previous values among its own rows, and the last
value of every account is carried from range to range on a table with one row per
account and range.  That table grows with the accounts, so it is merged with the rows
and never broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelaudit.sources.storage import written


def with_previous(df: DataFrame, columns: Sequence[str], key: str = "eid", month: str = "rpt_mth",
                  order: Sequence[str] = ("load_ts",), ignore_nulls: bool = False, prefix: str = "prev_",
                  known: Sequence[str] = ()) -> DataFrame:
    """Add ``prev_<c>`` for each column: its value on the account's previous row.

    Rows are ordered by ``month`` then ``order`` within ``key``, nulls first; rows with
    a null month must be removed by the caller.  With ``ignore_nulls`` the previous
    value is the last non-null value on any earlier row.  ``known`` columns get that value
    as ``known_<c>`` in the same pass.  Rows equal in month and order must be identical in
    the compared columns (exact copies).

    The ranged rows are written once, because the bounds of ranges are sampled and could
    differ if a lost task were computed again.
    """
    places = [month, *order, "_copy"]  # the last one also splits a long run of copies
    numbered = df.withColumn("_copy", F.monotonically_increasing_id())
    ranged = written(numbered.repartitionByRange(key, *places).withColumn("_range", F.spark_partition_id()), "histories")
    own = Window.partitionBy(key, "_range").orderBy(*places)
    earlier = own.rowsBetween(Window.unboundedPreceding, -1)
    wanted = {f"{prefix}{c}": (c, ignore_nulls) for c in columns} | {f"known_{c}": (c, True) for c in known}  # name: column, whether nulls are skipped
    found = {f"_own_{name}": F.last(c, ignorenulls=True).over(earlier) if skip else F.lag(c).over(own) for name, (c, skip) in wanted.items()}
    rows = ranged.withColumns({"_first": F.row_number().over(own) == 1, **found})

    # A struct as the ordering lets rows without a load time take part (max_by skips null orderings).
    place = F.struct(*places)
    ranges = ranged.groupBy(F.col(key).alias("_of"), F.col("_range").alias("_of_range")).agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), place) if skip else place).alias(name) for name, (c, skip) in wanted.items()])
    before = Window.partitionBy("_of").orderBy("_of_range")
    carried = ranges.select("_of", "_of_range", *[
        (F.last(name, ignorenulls=True).over(before.rowsBetween(Window.unboundedPreceding, -1)) if skip else F.lag(name).over(before)).alias(f"_carried_{name}")
        for name, (_, skip) in wanted.items()])
    joined = rows.join(carried.hint("merge"), F.col(key).eqNullSafe(F.col("_of")) & (F.col("_range") == F.col("_of_range")))
    return joined.select(*df.columns, *[
        (F.coalesce(f"_own_{name}", f"_carried_{name}") if skip else F.when(F.col("_first"), F.col(f"_carried_{name}")).otherwise(F.col(f"_own_{name}"))).alias(name)
        for name, (_, skip) in wanted.items()])


def previous_month(df: DataFrame, key: str = "eid", month: str = "rpt_mth") -> DataFrame:
    """Distinct (account, month) pairs with the account's previous present month."""
    w = Window.partitionBy(key).orderBy(month)
    return (df.select(key, month).filter(F.col(month).isNotNull()).distinct()
            .withColumn("prev_month", F.lag(month).over(w)))
