"""All pairs within a group as bounded tasks: the group is cut into blocks, and each pair of blocks is a tile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SMALL_TABLE_ROWS = 10_000


def find(parent: list[int], x: int) -> int:
    """Root of ``x`` in a union-find forest, shortening the path on the way."""
    while parent[x] != x:
        parent[x] = parent[parent[x]]
        x = parent[x]
    return x


def block_pairs(rows: DataFrame, groups: list[str], by: str, block_rows: int) -> DataFrame:
    """Deal each group's rows into blocks of about ``block_rows`` and repeat them for every tile.

    Adds ``block`` (the row's own), ``a`` and ``b`` (the tile's two blocks, ``a <= b``). Grouping
    the result by ``groups``, ``a`` and ``b`` brings every two rows of a group together in a tile
    of at most about two blocks, however large the group is.
    """
    blocks = rows.groupBy(*groups).agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    if blocks.count() <= SMALL_TABLE_ROWS:
        blocks = F.broadcast(blocks)
    dealt = rows.join(blocks, groups).withColumn("block", F.pmod(F.xxhash64(by), F.col("blocks")).cast("int"))
    return (dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("a", F.least("block", "other")).withColumn("b", F.greatest("block", "other"))
            .drop("other", "blocks"))
