"""Session helpers: building a session, finding shared scratch space, loading tables.

Jobs that write files, tables or checkpoints need a folder that every executor can
reach. On a cluster that is the folder named by ``spark.checkpoint.dir``; this module
reads it from the session and only invents a local folder when the session runs on a
``local`` master and no folder is configured (tests and single-machine runs).
"""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "quarry", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs are written for.

    AQE stays on so Spark coalesces small shuffle partitions and splits skewed join
    partitions at run time; the session time zone is UTC so dates and timestamps
    do not drift with the machine's zone; the web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str] | None):
    """Apply SQL settings for the duration of a block, then restore the previous values."""
    settings = settings or {}
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield spark
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


# Arriving files are often tiny; a small open cost lets one task read many of them.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": str(64 * 1024)}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The folder, visible to all executors, where jobs keep checkpoints and outputs.

    It is ``spark.checkpoint.dir`` when the session names one. A local session with
    no such setting gets a fresh folder of its own, registered as the checkpoint
    folder; a cluster session without the setting is an error, since a folder on
    the driver's disk is not visible to executors.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get(CHECKPOINT_DIR_KEY, None) or spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="quarry-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_token() -> str:
    """A short random token that keeps names of one run apart from every other run."""
    return uuid.uuid4().hex[:12]


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under the shared root for one job's output."""
    root = shared_root(spark)
    base = root[len("file:"):] if root.startswith("file:") else root
    return os.path.join(base, "quarry-out", f"{name}-{run_token()}")


def table_path(root: str, name: str) -> str:
    """Location of the input table ``name`` under the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` from the Parquet folder ``root``.

    Parquet keeps the scan columnar: Catalyst prunes unused columns and pushes
    filters into the reader for every job built on the result.
    """
    return spark.read.parquet(table_path(root, name))
