"""Training on all rows of a table: a model for each block of rows, and sums over the models."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of data in a block, which a task holds in memory.
BLOCK_BYTES = 8 << 20
#: Rows of a rare label are repeated in several blocks, so that each block has about this many, or all.
LEAST_ROWS = 200
#: Sums are taken of whole multiples of 1 / UNIT, so that they don't depend on the order of the blocks.
UNIT = 1 << 30


def deal(rows: DataFrame, id_col: str, label: str, data: str, block_bytes: int = BLOCK_BYTES,
         least_rows: int = LEAST_ROWS) -> tuple[DataFrame, int, list]:
    """Add the column ``block`` by a hash of the id; also returns the number of blocks and the sorted labels.

    ``data`` is the column whose bytes bound a block.
    """
    sizes = rows.groupBy(label).agg(F.count("*").alias("n"), F.sum(F.octet_length(data)).alias("bytes")).collect()
    blocks = 1 + sum(r["bytes"] or 0 for r in sizes) // block_bytes
    copies = rows.sparkSession.createDataFrame(
        [(r[label], min(blocks, -(-blocks * least_rows // r["n"]))) for r in sizes],
        rows.select(label).schema.add("copies", "long"))
    block = F.pmod(F.xxhash64(id_col, F.lit("block")), F.lit(blocks))
    dealt = (rows.join(F.broadcast(copies), label)
             .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
             .withColumn("block", F.pmod(block + F.col("copy"), F.lit(blocks)).cast("int")).drop("copies", "copy"))
    return dealt, blocks, sorted(r[label] for r in sizes)


def summed(dealt: DataFrame, blocks: int, fit: Callable[[pa.Table], np.ndarray], size: int, width: int = 1) -> np.ndarray:
    """The sum of the vectors of length ``size`` that ``fit`` makes of the blocks.

    ``width`` values that lie side by side, and are mostly zero together or not at all, are sent as one row.
    """
    columns = [f"v{k}" for k in range(width)]

    def parts(block: pa.Table) -> pa.Table:
        values = np.zeros((-(-size // width), width), dtype=np.int64)
        values.ravel()[:size] = np.rint(fit(block) * UNIT)
        at = np.flatnonzero(values.any(axis=1))
        return pa.table([at.astype(np.int32), *values[at].T], ["at", *columns])

    sums = (dealt.repartition(blocks, "block").groupBy("block")
            .applyInArrow(parts, ", ".join(["at int", *(f"{c} long" for c in columns)]))
            .groupBy("at").agg(*(F.sum(c).alias(c) for c in columns)).toArrow())
    total = np.zeros((-(-size // width), width))
    for k, column in enumerate(columns):
        total[sums["at"].to_numpy(), k] = sums[column].to_numpy() / UNIT
    return total.ravel()[:size]
