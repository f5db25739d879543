"""Documents dealt to shards by jump consistent hashing.

A row's shard follows from its key and the number of shards alone: no table of ranges or ring
positions is kept, and every machine computes the same answer. When a shard is appended, a row
either stays where it is or moves into the new shard, so that only 1/(n+1) of the rows move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.storage import on_workers, stored


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0 to ``shards`` - 1, of each 64-bit key.

    Every key walks its own pseudo-random sequence of jumps to ever higher shard numbers. Its shard
    is the last one that it reaches below ``shards``. All keys jump at once here, and those that
    have left the range drop out.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    state = keys.astype(np.int64).view(np.uint64)
    shard = np.zeros(len(state), dtype=np.int64)
    walking = np.arange(len(state))
    while len(walking):
        state = state * np.uint64(2862933555777941757) + np.uint64(1)
        chance = ((state >> np.uint64(33)) + np.uint64(1)).astype(np.float64) / (1 << 31)
        following = ((shard[walking] + 1) / chance).astype(np.int64)
        inside = following < shards
        walking, state = walking[inside], state[inside]
        shard[walking] = following[inside]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Column form of ``jump`` for keys of any type. Null is a key like any other."""
    @F.pandas_udf("int")
    def place(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series(jump(part.to_numpy(), shards).astype(np.int32))

    return place(F.xxhash64(key))


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard``, ``slot`` and ``grown_shard`` to every row.

    ``slot`` numbers the rows of a shard from 0 without gaps. ``grown_shard`` is the row's shard once
    one more is appended: either the same or number ``shards``. Rows with equal or null keys share a
    shard and get slots of their own; an empty table stays empty. Columns of these three names are
    replaced.

    Rows are numbered within the task that places them, and each task's slots begin where those of
    the tasks before it end. No shard is ever gathered in one place, however many rows share a key.
    """
    rows = on_workers(rows).drop("shard", "slot", "grown_shard")
    placed = stored(rows.select("*", shard_of(F.col(key), shards).alias("shard"),
                                shard_of(F.col(key), shards + 1).alias("grown_shard"),
                                F.monotonically_increasing_id().alias("_row")), "placed")
    task = F.shiftright("_row", 33)
    sizes = placed.groupBy("shard", task.alias("_task")).agg(F.count("*").alias("_rows"))
    before = Window.partitionBy("shard").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "_task", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("shard", "_task").orderBy("_row")
    return (placed.withColumn("_task", task).withColumn("_place", F.row_number().over(within) - 1)
            .join(stored(starts, "shard-starts"), ["shard", "_task"])
            .select(*rows.columns, "shard", (F.col("_start") + F.col("_place")).alias("slot"), "grown_shard"))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write assigned rows as Parquet, one folder ``shard=<number>`` for each shard.

    Rows stay in the tasks that hold them, so a large shard is written by many tasks.
    """
    assigned.write.partitionBy("shard").parquet(path)
