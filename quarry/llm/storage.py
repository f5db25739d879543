"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import os
import shutil
import tempfile

import quarry
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import run_token, session_conf, shared_root

#: Hand texts to Python a few megabytes at a time, so that tasks need little memory beside the heap.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}
#: Let Spark build a small Bloom filter of the wanted ids, so that other texts are dropped before a shuffle.
PRUNE_TEXTS = SMALL_BATCHES | {
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
}


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path under the shared folder, with the folder's own scheme."""
    return f"{shared_root(spark).rstrip('/')}/llm/{name}-{run_token()}"


def stored(df: DataFrame, name: str, settings: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` once as Parquet, under SQL ``settings`` if given, and read it back.

    This cuts the lineage: later jobs read the files instead of computing ``df`` again, also
    after executors are lost, and Spark knows the table's true size when it plans joins.
    """
    spark = df.sparkSession
    path = shared_path(spark, name)
    with session_conf(spark, settings):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def rows_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Join texts with a stored table of wanted ids, both keyed by ``doc_id``.

    The filter always holds; with it, Spark takes the ids as selective enough for a Bloom filter
    where ``PRUNE_TEXTS`` applies.
    """
    return texts.join(ids.where(F.col("doc_id") >= -(1 << 63)), "doc_id")


def on_workers(df: DataFrame) -> DataFrame:
    """Let Python workers import this package even where it is not installed on the executors.

    The package's source is sent along with the application once; ``df`` is returned as it is.
    """
    context = df.sparkSession.sparkContext
    if not any(name.endswith("/quarry-source.zip") for name in context.listFiles):
        package = os.path.dirname(quarry.__file__)
        archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="quarry-"), "quarry-source"), "zip",
                                      os.path.dirname(package), os.path.basename(package))
        context.addPyFile(archive)
    return df
