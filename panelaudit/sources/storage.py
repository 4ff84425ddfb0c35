"""Where jobs keep their own written tables and stream checkpoints.

Everything a job writes goes under the shared folder the cluster names in
``spark.checkpoint.dir``, so any executor (and a restarted driver) can read it.
Only when a session has no such setting (a local test session) is a private
scratch folder created and recorded as the session's checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = threading.Lock()
_cleaning: dict[SparkSession, tuple[int, str | None]] = {}  # running blocks per session, and its setting before the first


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, created locally only when the session names none."""
    configured = spark.conf.get(CHECKPOINT_SETTING, None) or spark.sparkContext.getConf().get(CHECKPOINT_SETTING, None)
    if configured:
        return configured
    if spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError(f"set {CHECKPOINT_SETTING} to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="panelaudit-")
    spark.conf.set(CHECKPOINT_SETTING, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of one job under the shared folder."""
    return os.path.join(shared_dir(spark), "panelaudit", purpose, uuid.uuid4().hex)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries that start in this block remove their shuffle files when they end.

    Otherwise the files stay until the driver happens to collect its garbage, and a job of many
    steps holds those of all its steps on disk at once.  The session's setting returns after the
    last of several concurrent blocks.
    """
    with _lock:
        running, before = _cleaning.get(spark) or (0, spark.conf.get(SHUFFLE_CLEANUP_SETTING, None))
        _cleaning[spark] = running + 1, before
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _lock:
            running, before = _cleaning.pop(spark)
            if running > 1:
                _cleaning[spark] = running - 1, before
            elif before is None:
                spark.conf.unset(SHUFFLE_CLEANUP_SETTING)
            else:
                spark.conf.set(SHUFFLE_CLEANUP_SETTING, before)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once under the shared folder and read back, so later steps neither recompute nor lose it."""
    path = run_dir(df.sparkSession, purpose)
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
