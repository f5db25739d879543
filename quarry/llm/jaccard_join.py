"""Exact join of documents whose sets of word 5-grams have a Jaccard similarity of 0.8 or more.

Each shingle of a document is hashed into one of many parts, and each part keeps the XOR of its
shingles' hashes: a parity sketch. A shingle that only one of two documents has changes one
part, so the number of parts that differ is at most the symmetric difference of the two sets.
For similarity s, that difference is at most ``(1 / s - 1)`` times the smaller set. By the
pigeonhole principle two similar documents therefore share parts, and they do so among the
first few parts in any order that depends on the parts' contents alone. Only those are joined.

Documents of about the same size share a size band, which fixes the number of parts; a
document just below the next band joins in that one too.

* Equal sets are one class from the start, so exact copies cost nothing further on.
* A part shared by few classes yields pairs, kept if they share as many parts as similar sets
  must. A part shared by many classes (a passage found everywhere, or a large group of near
  copies) yields no pairs; the sketch is long enough for a document to do without some parts.
* Classes with too many such common parts are joined by their rarest shingles instead. Of two similar
  sets, each holds a common shingle among its rarest fifth. A set with more shingles of its own than
  may differ drops out there, so quoting a common passage brings no documents together.

The candidates form families, which are cut into tiles. A tile holds the full sets of its
members; it compares long bit sketches first, then verifies exactly, and returns only a
spanning forest of the links, never all pairs of a group. Large families are dealt into tiles
twice at random, which ties nearly all that belongs together; only what is still apart from a
family's largest group is then compared with all the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrays import Texts, gram_hashes, mix, slices
from quarry.llm.components import components
from quarry.llm.storage import PRUNE_TEXTS, SMALL_BATCHES, on_workers, rows_of, stored
from quarry.llm.tiles import find
from quarry.llm.workers import releasing

WORDS = 5
PERCENT = 80
#: Parts that a document joins beyond those that may differ, as a share of its shingles.
SPARE = 0.1
#: A part that more classes share than this counts as common.
COMMON = 10
SKETCH_BITS = 4096
_LOG_STEP = np.log(1.01)
_SIZE_BITS = np.uint64(0xFFF)


def shingle_sets(texts: Texts, words: int = WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct word n-gram hashes of each text; one for a text of fewer words."""
    starts, ends, first = texts.word_spans()
    hashes = texts.span_hashes(starts, ends, lower=True)
    grams = gram_hashes(hashes, words)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= words:
            yield np.unique(grams[a:b - words + 1])
        else:
            yield gram_hashes(hashes[a:b], b - a) if b > a else grams[:0]


def set_code(shingles: np.ndarray) -> int:
    """A 64-bit code of a set, whose low 12 bits hold the logarithm of its size."""
    both = np.array([[shingles.sum(dtype=np.uint64)], [np.bitwise_xor.reduce(shingles)]], dtype=np.uint64)
    total = mix(mix(both[0]) + both[1])
    size = np.uint64(int(np.log(len(shingles)) / _LOG_STEP))
    return int((total & ~_SIZE_BITS | size).view(np.int64)[0])


def may_differ(size: int, percent: int) -> int:
    """How many shingles at most tell a set of this size from a similar one."""
    return size * (100 - percent) // percent


def part_keys(shingles: np.ndarray, percent: int = PERCENT) -> tuple[np.ndarray, bool]:
    """The parts by which a set is joined, and whether the set has as many as it needs."""
    n = len(shingles)
    band = int(np.log2(n)) // 2
    bands = [band, band + 1] if n * 100 >= percent * 4 ** (band + 1) else [band]
    wanted, enough, keys = may_differ(n, percent) + 1 + int(SPARE * n), True, []
    for k in bands:
        part = ((shingles >> np.uint64(32)) * np.uint64(4 ** (k + 1))) >> np.uint64(32)
        first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        parity = np.bitwise_xor.reduceat(shingles, first)
        key = mix(parity + part[first] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(k + 1))
        # Fuller parts first: they tell documents apart better. Ties fall by the key itself.
        filled = np.minimum(np.diff(np.r_[first, n]), 255).astype(np.uint64)
        order = np.argsort(((np.uint64(255) - filled) << np.uint64(56)) | (key >> np.uint64(8)), kind="stable")
        keys.append(key[order[:wanted]])
        enough &= len(first) >= wanted
    return np.concatenate(keys), enough


@releasing
def _sketches(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    seen = set()
    for batch in batches:
        for texts in slices(batch.column(1)):
            ids = batch.column(0).slice(texts.first, len(texts))
            sizes, codes, keys, enough = [], [], [], []
            for shingles in shingle_sets(texts):
                code = set_code(shingles) if len(shingles) else None
                sizes.append(len(shingles))
                codes.append(code)
                if code is None or code in seen:
                    keys.append(None)
                    enough.append(True)
                else:
                    seen.add(code)
                    own, full = part_keys(shingles, percent)
                    keys.append(own.view(np.int64))
                    enough.append(full)
            yield pa.record_batch({
                "doc_id": ids, "n_shingles": pa.array(sizes, pa.int64()), "code": pa.array(codes, pa.int64()),
                "keys": pa.array(keys, pa.list_(pa.int64())), "enough": pa.array(enough, pa.bool_())})


@releasing
def _shared_parts(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs of classes from rows sorted by key; for common parts ``(class, null, key)`` instead."""
    room = np.log(100 / percent) / _LOG_STEP + 1
    held_key, held_code = np.empty(0, np.int64), np.empty(0, np.int64)

    def pairs(key, code):
        first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        size = np.diff(np.r_[first, len(key)])
        some = np.repeat(size > COMMON, size)
        yield pa.record_batch({"x": code[some], "y": pa.nulls(int(some.sum()), pa.int64()), "key": key[some]})
        for n in np.unique(size[(size > 1) & (size <= COMMON)]).tolist():
            i, j = np.triu_indices(n, 1)
            begin = first[size == n]
            for at in range(0, len(begin), max(1, (1 << 18) // len(i))):
                group = code[begin[at:at + max(1, (1 << 18) // len(i)), None] + np.arange(n)]
                x, y = group[:, i].ravel(), group[:, j].ravel()
                near = np.abs((x & 0xFFF) - (y & 0xFFF)) <= room
                yield pa.record_batch({"x": x[near], "y": pa.array(y[near]), "key": pa.nulls(int(near.sum()), pa.int64())})

    for batch in batches:
        key = np.concatenate([held_key, batch.column(0).to_numpy()])
        code = np.concatenate([held_code, batch.column(1).to_numpy()])
        fresh = np.r_[True, (key[1:] != key[:-1]) | (code[1:] != code[:-1])]
        key, code = key[fresh], code[fresh]
        cut = int(np.searchsorted(key, key[-1]))
        if len(key) - cut > 1 << 16:
            # A very common part: pass on all but a tail that still marks it as common.
            some = slice(cut, len(key) - COMMON - 1)
            yield pa.record_batch({"x": code[some], "y": pa.nulls(len(code[some]), pa.int64()), "key": key[some]})
            keep = np.r_[0:cut, len(key) - COMMON - 1:len(key)]
            key, code = key[keep], code[keep]
        if cut:
            yield from pairs(key[:cut], code[:cut])
        held_key, held_code = key[cut:], code[cut:]
    if len(held_key):
        yield from pairs(held_key, held_code)


@releasing
def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column(1)):
            yield pa.record_batch({
                "doc_id": batch.column(0).slice(texts.first, len(texts)),
                "shingles": pa.array([s.tobytes() for s in shingle_sets(texts)], pa.binary()),
                "family": batch.column(2).slice(texts.first, len(texts))})


@releasing
def _shingle_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column(1)):
            yield pa.record_batch({
                "doc_id": batch.column(0).slice(texts.first, len(texts)),
                "shingles": pa.array([s.view(np.int64) for s in shingle_sets(texts)], pa.list_(pa.int64()))})


def rarest_shared(documents: DataFrame, percent: int) -> DataFrame:
    """Each set's rarest shingles that other sets hold too: ``doc_id`` and ``shingle``.

    Any two similar sets of the table have one of these in common. From the rarest on, as many are
    taken as may be missing in a similar set and one more; those that no other set holds count
    among them but are left out.
    """
    lists = on_workers(documents).mapInArrow(_shingle_lists, "doc_id long, shingles array<long>")
    rows = stored(lists.select("doc_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle")),
                  "shingles", PRUNE_TEXTS)
    held = rows.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    wanted = F.floor(F.col("n") * (100 - percent) / 100) + 1 - (F.col("n") - F.size("shared"))
    return (rows.join(held, "shingle").groupBy("doc_id", "n")
            .agg(F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("shared"))
            .where(wanted > 0)
            .select("doc_id", F.explode(F.slice("shared", F.lit(1), wanted.cast("int"))["shingle"]).alias("shingle")))


def _parity(sets: list[np.ndarray]) -> np.ndarray:
    bits = np.empty((len(sets), SKETCH_BITS), dtype=np.float32)
    for row, shingles in zip(bits, sets, strict=True):
        row[:] = 1 - 2 * (np.bincount((shingles & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS) & 1)
    return bits


def verify_tile(tile: pd.DataFrame, percent: int) -> pd.DataFrame:
    """A spanning forest of the links between the tile's two blocks."""
    tile = tile.sort_values("doc_id", ignore_index=True)
    sets = [np.frombuffer(x, dtype=np.uint64) for x in tile["shingles"]]
    size = np.array([len(s) for s in sets], dtype=np.int64)
    block, ids = tile["block"].to_numpy(), tile["doc_id"].to_numpy()
    left, right = (np.flatnonzero(block == tile[c].iloc[0]) for c in "ab")
    signs = _parity(sets)
    parent, forest = list(range(len(sets))), []
    differences = (SKETCH_BITS - signs[left] @ signs[right].T) / 2
    for i, differ in zip(left.tolist(), differences, strict=True):
        both = size[right] + size[i]
        # |A ^ B| = |A| + |B| - 2 |A & B| is at most (1 - s) / (1 + s) of |A| + |B|.
        near = right[differ * (100 + percent) <= (100 - percent) * both]
        for j in near.tolist():
            x, y = find(parent, i), find(parent, j)
            if x == y:
                continue
            small, large = (sets[i], sets[j]) if size[i] < size[j] else (sets[j], sets[i])
            at = np.minimum(np.searchsorted(large, small), len(large) - 1)
            common = int((large[at] == small).sum())
            if 100 * common >= percent * (int(size[i] + size[j]) - common):
                parent[max(x, y)] = min(x, y)
                forest.append((ids[i], ids[j]))
    return pd.DataFrame(forest, columns=["x", "y"], dtype="int64")


def spanning_links(sets: DataFrame, percent: int, block_rows: int) -> DataFrame:
    """Links that connect all similar sets of each family, directly or over others: ``x`` and ``y``.

    ``sets`` is a stored table of ``doc_id``, ``shingles`` and ``family``.
    """
    def verified(rows: DataFrame) -> DataFrame:
        return stored(rows.groupBy("family", "a", "b").applyInPandas(
            lambda tile: verify_tile(tile, percent), "x long, y long"), "links")

    def dealt(rows: DataFrame, deal: int) -> DataFrame:
        block = F.pmod(F.xxhash64("doc_id", F.lit(deal)), F.col("blocks")).cast("int")
        return verified(rows.select("doc_id", "shingles", "family", *(block.alias(c) for c in ("block", "a", "b"))))

    blocks = stored(sets.groupBy("family").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks")), "blocks")
    links = dealt(sets.join(blocks, "family"), 0)
    if blocks.where("blocks > 1").isEmpty():
        return links
    large = sets.join(blocks.where("blocks > 1"), "family")
    links = links.union(dealt(large, 1))

    groups = components(links)
    placed = stored(large.select("doc_id", "family").join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "family", F.coalesce("component_id", "doc_id").alias("group")), "groups")
    sizes = placed.groupBy("family", "group").agg(F.count("*").alias("n"))
    apart = stored(sizes.groupBy("family").agg(
        F.max_by("group", F.struct("n", "group")).alias("largest"),
        F.ceil(F.max("n") / block_rows).cast("int").alias("inner"),
        F.ceil((F.sum("n") - F.max("n")) / block_rows).cast("int").alias("outer")).where("outer > 0"), "apart")
    # Blocks of the largest group come last and only meet those of the others.
    inside = F.col("group") == F.col("largest")
    code = F.xxhash64("doc_id")
    rest = placed.join(apart, "family").select(
        "doc_id", F.when(inside, F.col("outer") + F.pmod(code, F.col("inner"))).otherwise(
            F.pmod(code, F.col("outer"))).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("outer") - 1 + F.when(inside, 0).otherwise(F.col("inner")))).alias("other"))
    # Sets of families that are done are dropped before the others are shuffled.
    left = sets.join(apart.select("family"), "family", "left_semi")
    return links.union(verified(left.join(rest, "doc_id").select(
        "doc_id", "shingles", "family", "block", F.least("block", "other").alias("a"),
        F.greatest("block", "other").alias("b"))))


def similar_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      percent: int = PERCENT, block_rows: int = 512) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. A
    document's set holds its distinct sequences of five words; a text of fewer words has its
    whole sequence as the only member. Two documents link when
    ``100 * |intersection| >= percent * |union|``; ``component_id`` is the least id reachable
    over links. Null texts and texts without a word have an empty set and link with nothing.
    Ids must be unique and not null. An empty table gives an empty result. Other columns are
    ignored, whatever their names.
    """
    docs = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    # The keys take more room than all else here, so they are made again for the shuffle instead of being stored.
    sketched = on_workers(docs).mapInArrow(
        lambda b: _sketches(b, percent), "doc_id long, n_shingles long, code long, keys array<long>, enough boolean")
    sketches = stored(sketched.drop("keys"), "sketches", SMALL_BATCHES)
    per_document = sketches.select("doc_id", "n_shingles", "code")
    classes = per_document.where("code is not null").groupBy("code").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"))

    parts = sketched.where("keys is not null").select(F.explode("keys").alias("key"), "code")
    shared = stored(parts.repartition("key").sortWithinPartitions("key", "code").mapInArrow(
        lambda b: _shared_parts(b, percent), "x long, y long, key long"), "shared-parts", SMALL_BATCHES)
    common = shared.where("y is null").groupBy(F.col("x").alias("code")).agg(F.count("*").alias("common"))
    scarce = sketches.where("not enough").select("code").distinct()
    info = classes.join(common, "code", "left").select(
        "code", "n", F.coalesce("common", F.lit(0)).alias("common"), (1 + F.floor(F.col("n") * SPARE)).alias("spare"))

    # Similar sets share `spare` parts at least; those that are common yield no pair.
    counted = shared.where("y is not null").groupBy("x", "y").agg(F.count("*").alias("parts"))
    # The smaller of two similar sets has at least `percent` of the larger one's spare parts.
    crowded = F.col("common") > F.floor(F.col("n") * (SPARE * percent / 100) - 1e-6)
    side = info.select("code", "spare", "common", crowded.alias("crowded"))
    pairs = (counted.join(side.toDF("x", "spare_x", "common_x", "crowded_x"), "x")
             .join(side.toDF("y", "spare_y", "common_y", "crowded_y"), "y")
             .where(F.col("parts") >= F.least("spare_x", "spare_y") - F.least("common_x", "common_y"))
             .where("not (crowded_x and crowded_y)").select("x", "y"))
    quoting = stored(info.where(crowded).join(classes.select("code", "first_id"), "code").select(
        F.col("first_id").alias("doc_id"), "code"), "crowded")
    by_shingle = rarest_shared(rows_of(docs, quoting).select(F.col("code").alias("doc_id"), "text"), percent)
    by_size = scarce.join(info, "code").select("code", F.explode(F.array(
        *(F.floor(F.log2(size)).cast("long") for size in (F.col("n"), F.col("n") * 100 / percent)))).alias("y"))
    families = components(pairs.union(by_shingle).union(by_size))

    members = stored(families.join(classes, families["node"] == classes["code"]).select(
        F.col("first_id").alias("doc_id"), F.col("component_id").alias("family")), "families")
    sets = stored(on_workers(rows_of(docs, members).select("doc_id", "text", "family")).mapInArrow(
        _sets, "doc_id long, shingles binary, family long"), "sets", PRUNE_TEXTS)
    joined = components(spanning_links(sets, percent, block_rows))
    by_class = classes.join(joined, classes["first_id"] == joined["node"], "left").select(
        "code", F.coalesce("component_id", "first_id").alias("component_id"))
    return per_document.join(by_class, "code", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
