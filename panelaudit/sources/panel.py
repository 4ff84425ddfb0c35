"""Loading a delivered panel onto the canonical vocabulary.

``load_panel`` reads one product's panel file and

1. renames source columns to canonical names (one ``select``, so renames are
   simultaneous; mappings naming absent columns are ignored, unmapped columns
   are dropped),
2. validates the stored types against the dictionary and stops on an error,
3. turns the reported month into a ``DateType`` month start and parses open and
   maturity dates delivered as text (CSV) into dates,
4. treats NaN in numeric columns as missing, then fills nulls with 0 in the
   nine indicator flags and in the recovery amount,
5. drops the product's excluded months (rows with no month stay) and applies the
   optional performance-level filter.

Everything is lazy: the result is a plan over the Parquet scan, so later checks
that use a few columns read only those columns, and the month exclusion is
applied to the raw column where Parquet can skip row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelaudit.functions.columns import normalize_month_sql
from panelaudit.sources.tables import (
    Product,
    Variable,
    read_dictionary,
    read_product,
    read_table,
)

KEY = "eid"
MONTH = "rpt_mth"

# Indicator flags that arrive with nulls meaning "not set", plus the recovery amount
# whose null means "nothing recovered"; all are filled with 0 at load.
FILLED_COLUMNS = (
    "fl_close", "fl_wo", "fl_evt", "fl_restr", "fl_excl",
    "new_evt", "new_wo", "lag_fl_evt", "lag_fl_wo", "rcv_amt",
)

# Date columns that a text delivery carries as strings; parsed at load so the date checks see them.
DATE_COLUMNS = ("dt_start", "dt_end")

_INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL_TYPES = (T.FloatType, T.DoubleType, T.DecimalType)
_DATETIME_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType)

TYPE_REPORT_SCHEMA = T.StructType([
    T.StructField("variable", T.StringType(), False),
    T.StructField("expected", T.StringType(), True),
    T.StructField("actual", T.StringType(), True),
    T.StructField("status", T.StringType(), False),
])


class PanelTypeError(ValueError):
    """A panel column has a type that its dictionary entry rules out."""


def rename_to_canonical(raw: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select the mapped columns under their canonical names.

    The key and month come first, then the other columns in the order the file
    stores them.  Mappings whose source column is absent are ignored.
    """
    source_to_canonical = {src: canon for canon, src in mapping.items() if src in raw.columns}
    ordered = [src for src in raw.columns if src in source_to_canonical]
    leading = [src for src in ordered if source_to_canonical[src] in (KEY, MONTH)]
    leading.sort(key=lambda s: (KEY, MONTH).index(source_to_canonical[s]))
    rest = [src for src in ordered if src not in leading]
    return raw.selectExpr(*[f"`{src}` AS `{source_to_canonical[src]}`" for src in leading + rest])


def type_name(dtype: T.DataType) -> str:
    """Lower-case SQL name of a type: bigint, double, date, timestamp, string."""
    return dtype.simpleString().lower()


def _status(var: Variable, dtype: T.DataType, has_fraction: bool | None) -> str:
    """ok / warn / error for one column; ``has_fraction`` is known for double columns only."""
    whole_double = isinstance(dtype, _FRACTIONAL_TYPES) and has_fraction is False
    if var.var_class == "Date":
        if isinstance(dtype, _DATETIME_TYPES + _INTEGER_TYPES):
            return "ok"
        if whole_double or isinstance(dtype, T.StringType):
            return "warn"
        return "error"
    kind = var.dtype
    if kind == "float":
        return "ok" if isinstance(dtype, _INTEGER_TYPES + _FRACTIONAL_TYPES + (T.BooleanType,)) else "error"
    if kind == "integer":
        if isinstance(dtype, _INTEGER_TYPES):
            return "ok"
        return "warn" if whole_double else "error"
    if kind == "datetime":
        if isinstance(dtype, _DATETIME_TYPES):
            return "ok"
        return "warn" if isinstance(dtype, T.StringType) else "error"
    if kind == "string":
        return "ok" if isinstance(dtype, T.StringType) else "error"
    return "ok"


def type_report_rows(renamed: DataFrame, dictionary: dict[str, Variable]) -> list[tuple]:
    """(variable, expected, actual, status) for each dictionary variable present.

    Only double columns declared integer, or of class Date, need their values
    inspected; all such columns are tested in one aggregate pass.
    """
    fields = {f.name: f.dataType for f in renamed.schema.fields}
    present = [v for v in dictionary.values() if v.name in fields]
    probe = [v.name for v in present
             if isinstance(fields[v.name], _FRACTIONAL_TYPES) and (v.dtype == "integer" or v.var_class == "Date")]
    fractions: dict[str, bool] = {}
    if probe:
        row = renamed.agg(*[
            F.count_if(F.col(c) != F.floor(F.col(c))).alias(c) for c in probe
        ]).first()
        fractions = {c: row[c] > 0 for c in probe}
    return [
        (v.name, v.dtype, type_name(fields[v.name]), _status(v, fields[v.name], fractions.get(v.name)))
        for v in present
    ]


def type_validation_report(spark: SparkSession, renamed: DataFrame,
                           dictionary: dict[str, Variable]) -> DataFrame:
    """The type validation report as a DataFrame (one row per mapped dictionary variable)."""
    return spark.createDataFrame(type_report_rows(renamed, dictionary), TYPE_REPORT_SCHEMA)


def prepare_panel(renamed: DataFrame, product: Product) -> DataFrame:
    """Month normalization, NaN and flag handling and the product's filters on a renamed panel.

    The excluded months are dropped on the stored month value first (so the
    predicate can reach the Parquet scan), then every column is converted in one
    projection.
    """
    types = {f.name: f.dataType for f in renamed.schema.fields}
    df = renamed
    if MONTH in types and product.excluded_months:
        months = ", ".join(str(int(m)) for m in product.excluded_months)
        if isinstance(types[MONTH], _INTEGER_TYPES):
            df = df.filter(f"`{MONTH}` IS NULL OR `{MONTH}` NOT IN ({months})")
        else:
            parsed = normalize_month_sql(MONTH, types[MONTH])
            excluded = ", ".join(f"make_date({m // 100}, {m % 100}, 1)" for m in product.excluded_months)
            df = df.filter(f"({parsed}) IS NULL OR ({parsed}) NOT IN ({excluded})")
    exprs = []
    for name, dtype in types.items():
        c = f"`{name}`"
        if name == MONTH:
            c = normalize_month_sql(name, dtype)
        elif name in DATE_COLUMNS and isinstance(dtype, T.StringType):
            c = f"try_to_date(trim({c}))"
        elif isinstance(dtype, (T.FloatType, T.DoubleType)):
            # A NaN is a missing value, never a number that compares greater than anything.
            c = f"nanvl({c}, CAST(NULL AS {dtype.simpleString()}))"
        if name in FILLED_COLUMNS:
            c = f"coalesce({c}, CAST(0 AS {dtype.simpleString()}))"
        exprs.append(f"{c} AS `{name}`")
    df = df.selectExpr(*exprs)
    if product.level_filter is not None and "grp1" in types:
        df = df.filter(f"grp1 = {int(product.level_filter)}")
    return df


def load_panel(spark: SparkSession, data_dir: str, product: str = "TL01",
               dictionary: dict[str, Variable] | None = None, validate: bool = True,
               source_format: str = "parquet", schema: T.StructType | str | None = None) -> DataFrame:
    """Read and prepare the panel of ``product`` (the input ``P`` of every check).

    ``source_format`` is ``parquet`` or ``csv`` (``<panel_table>.csv`` with a
    header row); ``schema`` fixes the source column types of a CSV delivery
    instead of inferring them.
    """
    prod = read_product(spark, data_dir, product)
    if prod.panel_table is None:
        raise ValueError(f"product {product} has no delivered panel")
    raw = read_table(spark, data_dir, prod.panel_table, source_format, schema)
    renamed = rename_to_canonical(raw, prod.mapping)
    if validate:
        dictionary = dictionary if dictionary is not None else read_dictionary(spark, data_dir)
        errors = [r for r in type_report_rows(renamed, dictionary) if r[3] == "error"]
        if errors:
            raise PanelTypeError("columns with unusable types: " +
                                 ", ".join(f"{v} ({a}, expected {e})" for v, e, a, _ in errors))
    return prepare_panel(renamed, prod)


def load_renamed(spark: SparkSession, data_dir: str, product: str = "TL01",
                 source_format: str = "parquet", schema: T.StructType | str | None = None) -> DataFrame:
    """The product's panel renamed to canonical columns, before any conversion."""
    prod = read_product(spark, data_dir, product)
    raw = read_table(spark, data_dir, prod.panel_table, source_format, schema)
    return rename_to_canonical(raw, prod.mapping)
