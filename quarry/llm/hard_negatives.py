"""Hard negatives for contrastive training, by the threshold algorithm over sorted dimensions.

For an anchor and one of its positives (close vectors of its own label), the hard negatives are
the closest vectors of other labels whose score lies within a stated share of the positive's.
Scores are exact: components are rounded down to whole multiples of 1/256, so that inner products
are integers.

Vectors are dealt into blocks. A task sorts one block by each dimension and walks these lists from
the end that suits the sign of the anchor's component. The components last passed bound the score
of all vectors not met yet, so the walk ends once that bound is below all that could still matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.storage import on_workers, stored

SCALE = 256
#: Components in a block of vectors, and anchors in a block of anchors. A task searches one for the other.
BLOCK_COMPONENTS = 1 << 19
ANCHORS = 2048
FIRST_DEPTH = 16


class SortedLists:
    """A block of integer vectors, with one list for each dimension that is sorted by component."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = np.argsort(codes, axis=0, kind="stable").T.copy()
        self.sorted = np.take_along_axis(codes, self.order.T, axis=0).T.copy()

    def search(self, anchor: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores that hold, for each window, the k best allowed rows and all that tie with them.

        Window i takes scores from ``low[i]`` to ``high[i]``. The result may hold further rows.
        """
        size = len(self.codes)
        used = np.flatnonzero(anchor)
        weights = anchor[used]
        met = ~allowed
        rows, scores = [np.empty(0, dtype=np.int64)], [np.empty(0)]
        depth, to = 0, min(FIRST_DEPTH, size)
        up = weights < 0
        while True:
            fresh = np.zeros(size, dtype=bool)
            fresh[self.order[used[up], depth:to]] = True
            fresh[self.order[used[~up], size - to:size - depth]] = True
            if to == size:
                fresh[:] = True      # also where the anchor is all zeros and no list is walked
            fresh = np.flatnonzero(fresh & ~met)
            met[fresh] = True
            rows.append(fresh)
            scores.append(self.codes[fresh] @ anchor)
            if to == size:
                break
            last = np.where(up, self.sorted[used, to - 1], self.sorted[used, size - to])
            bound = last @ weights
            found = np.concatenate(scores)
            if all(bound < a or self._settled(found, a, b, k, bound) for a, b in zip(low, high)):
                break
            depth, to = to, min(2 * to, size)
        return np.concatenate(rows), np.concatenate(scores)

    @staticmethod
    def _settled(scores: np.ndarray, low: float, high: float, k: int, bound: float) -> bool:
        """Whether k scores within the window lie strictly above the bound of all rows not met."""
        return np.count_nonzero((scores >= low) & (scores <= high) & (scores > bound)) >= k


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Integer vectors as rows of a matrix of doubles; shorter ones end in zeros."""
    column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    matrix = np.zeros((len(column), width))
    matrix[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return matrix


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores; of equal ones, those with smaller ids."""
    return np.lexsort((ids, -scores))[:k]


def _tile(width: int, k: int, windows: tuple[int, int] | None):
    """Search one block of vectors for one block of anchors.

    Without ``windows``, the anchor's own label is searched, else all others, for each positive.
    """
    def search(vectors: pa.Table, anchors: pa.Table) -> pa.Table:
        found = {name: [] for name in ("anchor_id", "positive_id", "positive_score", "id", "score")}
        if len(vectors) and len(anchors):
            ids, labels = vectors["vec_id"].to_numpy(), vectors["label"].to_numpy()
            lists = SortedLists(_matrix(vectors["codes"], width))
            positives = anchors["positives"].to_pylist() if windows else [[(None, None)]] * len(anchors)
            for anchor, label, code, wanted in zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(),
                                                   _matrix(anchors["codes"], width), positives):
                if windows:
                    wanted = [(p["id"], p["score"]) for p in wanted]
                    # Whole numbers s with least * p <= 100 * s <= most * p.
                    low = np.array([-(-windows[0] * p // 100) for _, p in wanted], dtype=float)
                    high = np.array([windows[1] * p // 100 for _, p in wanted], dtype=float)
                    allowed = labels != label
                else:
                    low, high = np.array([-np.inf]), np.array([np.inf])
                    allowed = (labels == label) & (ids != anchor)
                rows, scores = lists.search(code, allowed, low, high, k)
                for (positive, score), a, b in zip(wanted, low, high):
                    inside = np.flatnonzero((scores >= a) & (scores <= b))
                    inside = inside[_best(ids[rows[inside]], scores[inside], k)]
                    found["anchor_id"] += [anchor] * len(inside)
                    found["positive_id"] += [positive] * len(inside)
                    found["positive_score"] += [score] * len(inside)
                    found["id"] += ids[rows[inside]].tolist()
                    found["score"] += scores[inside].astype(np.int64).tolist()
        return pa.table({name: pa.array(values, pa.int64()) for name, values in found.items()})

    return search


def _search(vectors: DataFrame, anchors: DataFrame, by: list[str], anchor_blocks: int, search) -> DataFrame:
    """Bring each block of vectors together with each block of anchors; with ``by``, within these groups only.

    Both tables say in ``blocks`` how many blocks of vectors there are, in their group if any.
    """
    share = F.xxhash64("vec_id")
    left = (vectors.withColumn("block", F.pmod(share, "blocks"))
            .withColumn("anchor_block", F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1)))))
    right = (anchors.withColumn("anchor_block", F.pmod(share, F.lit(anchor_blocks)).cast("int"))
             .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    right = right.toDF(*right.columns)   # columns of its own, as both sides may stem from one table
    keys = [*by, "block", "anchor_block"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        search, "anchor_id long, positive_id long, positive_score long, id long, score long")


def _first(found: DataFrame, groups: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   least: int = 30, most: int = 90) -> DataFrame:
    """The hard negatives of every anchor and positive, best first.

    ``vectors`` holds ``vec_id`` (unique), ``embedding`` and ``label``; rows where ``is_anchor`` holds
    are searched for among all rows. An anchor's positives are the ``positives`` other rows of its label with
    the highest scores. For each, up to ``negatives`` rows of other labels are returned whose score is
    ``least`` to ``most`` per cent of the positive's: ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``. Equal scores go by the smaller id.

    Rows without an id, label or vector take no part, nor do vectors with a component that is null or not
    finite, or so large (2**18 over the root of the length) that scores would not stay exact. Shorter
    vectors count as if they ended in zeros. Anchors without a positive or a fitting negative have no rows.
    """
    x = F.col("embedding")
    exact = F.lit(float(1 << 18)) / F.sqrt(F.greatest(F.size(x), F.lit(1)))
    sound = F.forall(x, lambda c: F.coalesce(F.abs(c.cast("double")) < exact, F.lit(False)))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & sound)
    codes = F.transform(x, lambda c: F.floor(c.cast("double") * SCALE).cast("int"))
    rows = stored(rows.select("vec_id", "label", codes.alias("codes"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")),
                  "vectors")
    size = rows.agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors"),
                    F.coalesce(F.max(F.size("codes")), F.lit(0)).alias("width")).first()
    block_rows = max(1, BLOCK_COMPONENTS // max(1, size.width))
    anchor_blocks = max(1, -(-size.anchors // ANCHORS))
    anchors = rows.where("anchor").drop("anchor")
    rows = on_workers(rows).drop("anchor")

    blocks = stored(rows.groupBy("label").agg(F.ceil(F.count("*") / block_rows).alias("blocks")), "label-blocks")
    near = _search(rows.join(blocks, "label"), anchors.join(blocks, "label"), ["label"], anchor_blocks,
                   _tile(size.width, positives, None))
    closest = _first(near, ["anchor_id"], positives).groupBy("anchor_id").agg(
        F.collect_list(F.struct("id", "score")).alias("positives"))
    anchors = stored(anchors.join(closest, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "anchors")

    blocks = F.lit(-(-size.rows // block_rows)).cast("long")
    far = _search(rows.withColumn("blocks", blocks), anchors.withColumn("blocks", blocks), [], anchor_blocks,
                  _tile(size.width, negatives, (least, most)))
    return _first(far, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
