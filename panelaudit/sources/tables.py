"""Reading the delivered tables and the small configuration tables.

Panels are large and stay distributed.  The configuration tables (products,
column mapping, variable dictionary) are a few dozen rows that decide which
columns and expressions a job uses, so they are read once to the driver as
plain Python values; their size is checked, not assumed.
"""

from __future__ import annotations

import functools
import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType



# Formats a delivered panel may arrive in; configuration tables are always Parquet.
TABLE_FORMATS = ("parquet", "csv")


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` inside a data folder (one file or folder per table, named by format)."""
    if fmt not in TABLE_FORMATS:
        raise ValueError(f"unsupported table format {fmt!r}; use one of {TABLE_FORMATS}")
    return os.path.join(data_dir, f"{name}.{fmt}")


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet",
               schema: StructType | str | None = None) -> DataFrame:
    """Read one delivered table.

    CSV files have a header row.  Without ``schema`` the column types are
    inferred, which costs one extra pass over the files; on a large delivery pass
    the schema (for example that of an earlier Parquet delivery) instead.
    """
    path = table_path(data_dir, name, fmt)
    if fmt == "csv":
        reader = spark.read.option("header", True).option("mode", "PERMISSIVE")
        reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
        return reader.csv(path)
    return spark.read.parquet(path)


def _version(spark: SparkSession, path: str) -> int | None:
    """Modification time of a table on any storage, used to notice a replaced configuration file."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    storage = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return storage.getFileStatus(target).getModificationTime() if storage.exists(target) else None


def table_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Whether a table has been delivered, on any storage."""
    return _version(spark, table_path(data_dir, name)) is not None


@functools.lru_cache(maxsize=256)
def _config_rows(spark: SparkSession, path: str, version: int | None) -> tuple:
    return tuple(r.asDict(recursive=True) for r in spark.read.parquet(path).collect())


def read_config_rows(spark: SparkSession, data_dir: str, name: str) -> list[dict]:
    """Read a configuration table to the driver.

    The rows are remembered per session and file version, so the many jobs of one
    run read each configuration table once.
    """
    path = table_path(data_dir, name)
    return [dict(r) for r in _config_rows(spark, path, _version(spark, path))]


@dataclass(frozen=True)
class Variable:
    """One entry of the variable dictionary."""

    name: str
    display_name: str
    var_class: str
    dtype: str
    min_value: float | None
    max_value: float | None
    valid_values: tuple | None
    downstream: tuple
    required: bool


@dataclass(frozen=True)
class Product:
    """A validated product and the settings of its panel load."""

    code: str
    product_type: str
    panel_table: str | None
    excluded_months: tuple = ()
    level_filter: int | None = None
    mapping: dict = field(default_factory=dict)


def read_dictionary(spark: SparkSession, data_dir: str) -> dict[str, Variable]:
    """The variable dictionary keyed by canonical name, in table order."""
    out: dict[str, Variable] = {}
    for r in read_config_rows(spark, data_dir, "variable_dictionary"):
        out[r["variable"]] = Variable(
            name=r["variable"],
            display_name=r["display_name"],
            var_class=r["var_class"],
            dtype=r["dtype"],
            min_value=r.get("min_value"),
            max_value=r.get("max_value"),
            valid_values=tuple(r["valid_values"]) if r.get("valid_values") is not None else None,
            downstream=tuple(r.get("downstream") or ()),
            required=bool(r.get("required")),
        )
    return out


def read_products(spark: SparkSession, data_dir: str) -> dict[str, Product]:
    """Products with their canonical -> source column mapping."""
    mapping: dict[str, dict[str, str]] = {}
    for r in read_config_rows(spark, data_dir, "column_mapping"):
        mapping.setdefault(r["product_code"], {})[r["canonical_name"]] = r["source_name"]
    out: dict[str, Product] = {}
    for r in read_config_rows(spark, data_dir, "products"):
        months = r.get("excluded_months")
        level = r.get("level_filter")
        out[r["product_code"]] = Product(
            code=r["product_code"],
            product_type=r["product_type"],
            panel_table=r.get("panel_table"),
            excluded_months=tuple(int(m) for m in months if m is not None) if months else (),
            level_filter=int(level) if level is not None else None,
            mapping=mapping.get(r["product_code"], {}),
        )
    return out


def read_product(spark: SparkSession, data_dir: str, code: str) -> Product:
    """One product's settings; unknown codes raise."""
    products = read_products(spark, data_dir)
    if code not in products:
        raise KeyError(f"unknown product {code!r}; known: {sorted(products)}")
    return products[code]
