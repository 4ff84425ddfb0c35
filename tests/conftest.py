"""Shared fixtures: a local Spark session and the folder of delivered test tables.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; it has no default, so a run without it fails loudly.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

PANEL_TABLES = ("term_panel", "revolving_panel", "column_mapping", "products", "variable_dictionary", "attestations")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="panelaudit-tests-")
    session = (SparkSession.builder.master("local[*]")
               .appName("panelaudit-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the delivered tables registered as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PANEL_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_same_rows(spark_df, con, sql: str):
    """The Spark result and the SQL result hold the same rows (order ignored, floats to 9 digits)."""
    got = normalized(tuple(r) for r in spark_df.collect())
    rel = con.sql(sql)
    assert list(spark_df.columns) == list(rel.columns), (spark_df.columns, rel.columns)
    want = normalized(rel.fetchall())
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)


# Canonical columns of a loaded term panel and their types, for panels built inside tests.
PANEL_SCHEMA = (
    "eid bigint, rpt_mth date, past_d double, past_c double, rcv_amt double, cur_amt double, grp1 double, "
    "grp2 double, fl_close double, fl_wo double, fl_evt double, lag_fl_evt double, new_evt double, "
    "lag_fl_wo double, new_wo double, sc_orig double, sc_curr double, dt_start date, dt_end date, "
    "tot_term double, rem_term double, mos_bk double, ann_rate double, face_val double, init_amt double, "
    "fl_restr double, fwd_amt double, mos_to_evt double, max_lim double, fl_excl double, load_ts timestamp"
)
FILLED = ("fl_close", "fl_wo", "fl_evt", "fl_restr", "fl_excl", "new_evt", "new_wo", "lag_fl_evt", "lag_fl_wo",
          "rcv_amt")


def make_panel(spark, rows: list[dict], drop: tuple[str, ...] = ()):
    """A loaded panel from a few hand-written rows; absent values are null, flags and recoveries 0.

    Rows without ``load_ts`` get one that follows their position, so the order of
    rows within a month is the order they are written in.
    """
    names = [c.split()[0] for c in PANEL_SCHEMA.split(", ")]
    base = dt.datetime(2030, 1, 1)
    full = []
    for i, r in enumerate(rows):
        row = {c: (0.0 if c in FILLED else None) for c in names}
        row["load_ts"] = base + dt.timedelta(minutes=i)
        row.update(r)
        full.append(tuple(row[c] for c in names))
    df = spark.createDataFrame(full, PANEL_SCHEMA)
    return df.drop(*drop) if drop else df


def month(y: int, m: int) -> dt.date:
    return dt.date(y, m, 1)
