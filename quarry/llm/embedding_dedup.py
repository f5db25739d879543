"""Near-duplicate vectors: exact cosine links between vectors with the same label.

Equal vectors are first folded into one class. The classes of a label are dealt into blocks,
and every pair of blocks is one tile, compared by one task. Within a tile the vectors lie in
the axes of the label's principal components, largest variance first: products of the leading
axes are accumulated a few at a time, and after each step a pair is dropped once its partial
product plus the product of the two remaining norms (which bounds what is missing) cannot
reach the threshold. Only pairs that survive every step are compared in full.

A tile returns, per class, how many vectors it links to, and a spanning forest of its links;
the links themselves are never listed, so a group of thousands of near copies stays small.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import components
from quarry.llm.storage import on_workers, stored
from quarry.llm.tiles import block_pairs, find

BLOCK_ROWS = 4096
STEP = 16
SLACK = 1e-9


def surviving_pairs(left: np.ndarray, right: np.ndarray, threshold: float, step: int = STEP):
    """Index pairs of unit rows whose product may reach ``threshold``.

    Both sides list their axes in the same order, those of largest variance first.
    """
    width = left.shape[1]

    def rest(x, k):
        return np.sqrt(np.maximum(0, (x[:, k:] ** 2).sum(1)))

    k = min(step, width)
    partial = left[:, :k] @ right[:, :k].T
    i, j = np.nonzero(partial + np.outer(rest(left, k), rest(right, k)) >= threshold - SLACK)
    partial = partial[i, j]
    while k < width and len(i):
        to = min(k + step, width)
        partial = partial + np.einsum("ij,ij->i", left[i, k:to], right[j, k:to])
        k = to
        alive = partial + rest(left, k)[i] * rest(right, k)[j] >= threshold - SLACK
        i, j, partial = i[alive], j[alive], partial[alive]
    return i, j


def compare_tile(tile: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links of one tile: a row ``(vec_id, linked, other)`` per linked class and forest edge."""
    tile = tile.sort_values("vec_id", ignore_index=True)
    raw = np.array(tile["vector"].tolist(), dtype=np.float64)
    scale = np.abs(raw).max(1, keepdims=True)
    unit = raw / scale
    norms = np.sqrt((unit * unit).sum(1))
    unit = unit / norms[:, None]
    _, axes = np.linalg.eigh(unit.T @ unit)
    turned = unit @ axes[:, ::-1]
    block, size = tile["block"].to_numpy(), tile["size"].to_numpy()
    a, b = tile["a"].iloc[0], tile["b"].iloc[0]
    left, right = np.flatnonzero(block == a), np.flatnonzero(block == b)
    linked = np.zeros(len(tile), dtype=np.int64)
    parent = list(range(len(tile)))
    forest = []
    for start in range(0, len(left), 512):
        rows = left[start:start + 512]
        i, j = surviving_pairs(turned[rows], turned[right], threshold)
        i, j = rows[i], right[j]
        if a == b:
            i, j = i[i < j], j[i < j]
        for at in range(0, len(i), 1 << 16):
            p, q = i[at:at + (1 << 16)], j[at:at + (1 << 16)]
            cosine = np.einsum("ij,ij->i", raw[p] / scale[p], raw[q] / scale[q]) / (norms[p] * norms[q])
            p, q = p[cosine >= threshold], q[cosine >= threshold]
            np.add.at(linked, p, size[q])
            np.add.at(linked, q, size[p])
            for x, y in zip(p.tolist(), q.tolist(), strict=True):
                x, y = find(parent, x), find(parent, y)
                if x != y:
                    parent[max(x, y)] = min(x, y)
                    forest.append((x, y))
    ids = tile["vec_id"].to_numpy()
    some = np.flatnonzero(linked)
    x, y = np.array(forest, dtype=np.int64).reshape(-1, 2).T
    return pd.DataFrame({
        "vec_id": np.concatenate([ids[some], ids[x]]),
        "linked": np.concatenate([linked[some], np.zeros(len(x), dtype=np.int64)]),
        "other": pd.array([None] * len(some) + ids[y].tolist(), dtype="Int64")})


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label",
                           block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors link when their labels are equal and not null, their lengths are equal, and
    their cosine in double precision is at least ``threshold``. Vectors that are null, empty
    or zero, or that hold a null or non-finite component, link with nothing, not even with
    equal ones. ``n_links`` counts directly linked vectors, exact copies among them;
    ``component_id`` is the least id reachable over links, and ``kept`` marks that vector.
    Ids must be unique and not null. An empty table gives an empty result. Other columns are
    ignored, whatever their names.
    """
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"),
                          vector.alias("vector"))
    usable = (F.col("label").isNotNull() & F.coalesce(F.size("vector"), F.lit(0)).__gt__(0)
              & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
              & F.exists("vector", lambda x: x != 0))
    # Minus zero equals zero, so it must not tell vectors apart.
    usable_rows = rows.where(F.coalesce(usable, F.lit(False))).withColumn(
        "vector", F.transform("vector", lambda x: x + F.lit(0.0)))
    keyed = usable_rows.withColumn("code", F.sha2(F.to_json(F.struct("label", "vector")), 256))
    classes = stored(keyed.groupBy("code").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("size"), F.first("label").alias("label"),
        F.first("vector").alias("vector")).withColumn("width", F.size("vector")), "vector-classes")
    members = keyed.select("code", F.col("vec_id").alias("member"))

    tiles = block_pairs(classes.drop("code"), ["label", "width"], "vec_id", block_rows)
    found = stored(on_workers(tiles).groupBy("label", "width", "a", "b").applyInPandas(
        lambda tile: compare_tile(tile, threshold), "vec_id long, linked long, other long"), "vector-links")

    linked = found.groupBy("vec_id").agg(F.sum("linked").alias("linked"))
    reached = components(found.where("other is not null").select("vec_id", "other"))
    per_class = (classes.select("code", "vec_id", "size").join(linked, "vec_id", "left")
                 .join(reached.withColumnRenamed("node", "vec_id"), "vec_id", "left")
                 .select("code", (F.coalesce("linked", F.lit(0)) + F.col("size") - 1).alias("n_links"),
                         F.coalesce("component_id", "vec_id").alias("component_id")))
    joined = members.join(per_class, "code").select(F.col("member").alias("vec_id"), "n_links", "component_id")
    return rows.select("vec_id").join(joined, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))
