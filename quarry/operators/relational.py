"""Equi-joins and cogroup.

Repeated keys multiply, NULL keys never match (SQL semantics). Joins are left to
Catalyst and AQE, which broadcast a side only while its measured size allows it, so
a table that grows is never shipped whole to every executor by mistake.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def join_inner(left: DataFrame, right: DataFrame, on: str | list[str] | Column) -> DataFrame:
    """Inner equi-join; repeated keys on both sides multiply."""
    return left.join(right, on, "inner")


def join_left_outer(left: DataFrame, right: DataFrame, on: str | list[str] | Column) -> DataFrame:
    """Left outer join: unmatched left rows stay, with NULLs for the right side."""
    return left.join(right, on, "left")


def join_right_outer(left: DataFrame, right: DataFrame, on: str | list[str] | Column) -> DataFrame:
    """Right outer join: unmatched right rows stay, with NULLs for the left side."""
    return left.join(right, on, "right")


def join_full_outer(left: DataFrame, right: DataFrame, on: str | list[str]) -> DataFrame:
    """Full outer join on named key columns, which come out merged into one column each."""
    return left.join(right, on, "full")


def join_composite_key(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on several key columns at once; all must be equal, NULLs never match."""
    return left.join(right, keys, "inner")


def join_multiway(frames: list[DataFrame], on: str, how: str = "inner") -> DataFrame:
    """Join several inputs on one shared key column.

    All joins use the same key, so each input is shuffled once on it and the
    later joins reuse that partitioning instead of shuffling again.
    """
    return reduce(lambda acc, nxt: acc.join(nxt, on, how), frames)


def join_broadcast_lookup(facts: DataFrame, dimension: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Attach the columns of a small table, read from files, to facts.

    Spark knows the size of the files and broadcasts the table while it is below
    ``spark.sql.autoBroadcastJoinThreshold``; then the facts are not shuffled and a hot key among them costs
    nothing extra. A table that has outgrown the limit is shuffled, and skewed keys are split at run time.
    """
    return facts.join(dimension, on, how)


def join_broadcast_anti(df: DataFrame, column: str, blocklist: DataFrame,
                        block_column: str | None = None) -> DataFrame:
    """Drop rows whose ``column`` equals an entry of a blocklist (exact match), which is broadcast while small."""
    right = blocklist.select(F.col(block_column or column).alias("__blocked")).distinct()
    return df.join(right, F.col(column) == F.col("__blocked"), "left_anti")


def blocklist_frame(spark, words: list[str], column: str = "word") -> DataFrame:
    """A one-column DataFrame of blocklist entries, for ``join_broadcast_anti``.

    Written out in the plan itself, so that Spark knows how small it is.
    """
    return spark.range(1).select(F.explode(F.array(*[F.lit(w) for w in words]).cast("array<string>")).alias(column))


def cogroup(left: DataFrame, right: DataFrame, key: str, left_value: Column | str,
            right_value: Column | str, left_name: str = "lefts", right_name: str = "rights",
            sort: bool = True) -> DataFrame:
    """One row per key present on either side, holding each side's values as a list.

    Each side is reduced to one row per key first (partial aggregation keeps the
    shuffle small), then the two are full-joined. A side without the key gives an
    empty list, never NULL. NULL values are kept in the lists; with ``sort`` they
    are ordered ascending, NULLs first.
    """

    def gather(df: DataFrame, value: Column | str, name: str) -> DataFrame:
        val = F.col(value) if isinstance(value, str) else value
        # Wrapping in a struct keeps NULL values, which collect_list would skip.
        items = F.collect_list(F.struct(val.alias("v")))
        if sort:
            items = F.array_sort(items)
        return df.groupBy(key).agg(F.transform(items, lambda s: s["v"]).alias(name))

    lefts = gather(left, left_value, left_name)
    rights = gather(right, right_value, right_name)
    joined = lefts.join(rights, key, "full")
    return joined.select(
        key,
        F.coalesce(F.col(left_name), F.array().cast(lefts.schema[left_name].dataType)).alias(left_name),
        F.coalesce(F.col(right_name), F.array().cast(rights.schema[right_name].dataType)).alias(right_name),
    )
