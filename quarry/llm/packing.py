"""Packing tokenized documents into as few fixed-length training sequences as possible.

Documents are tokenized and cut into pieces of at most one sequence. The pieces are dealt into
large groups, each packed by one task with a linear grouping scheme: the large pieces, sorted by
length, fall into groups of equal cardinality and are all rounded up to their group's longest.
With so few sizes the best mix of configurations (which sizes share a sequence) is a small linear
program, solved by adding configurations as long as they help. Actual pieces then take the places
of the rounded ones, and what is left, with all small pieces, goes by best fit into the gaps.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.byte_tokens import ByteTokenizer
from quarry.llm.storage import SMALL_BATCHES, on_workers, stored
from quarry.llm.workers import releasing

#: The words of so many texts, and of texts with so many words, are encoded together.
TEXTS = 256
WORDS = 4_000_000
GROUP_PIECES = 50_000
SIZES = 64
#: Share of the planned sequences that is built. Rounding up makes the plan a little too long.
PLANNED = 0.7


@lru_cache(1)
def _tokenizer(tokenizer_json: str) -> ByteTokenizer:
    return ByteTokenizer(tokenizer_json)


def _encoded(tokenizer: ByteTokenizer, cut: list[tuple], end: bytes, capacity: int) -> Iterator[pa.RecordBatch]:
    """The pieces of documents, given as their ids, words and where each document's words begin."""
    words = pa.chunked_array([words for _, words, _ in cut]).unify_dictionaries()
    known = tokenizer.encode(words.chunk(0).dictionary)
    for (doc_ids, _, first), chunk in zip(cut, words.chunks, strict=True):
        found = known.take(chunk.indices)
        at = np.frombuffer(found.buffers()[1], dtype=np.int64)[first].tolist()
        data, rows = memoryview(found.buffers()[2] or b""), []
        for k, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)):
            ids = bytes(data[a:b]) + end
            total = len(ids) // 4
            cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
            rows += [(k, n, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                     for n, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]
        own, piece, start, length, crc = np.array(rows, dtype=np.int64).T
        yield pa.record_batch({"doc_id": pa.array(doc_ids, pa.int64()).take(pa.array(own)),
                               "piece": piece.astype(np.int32), "start": start, "length": length, "ids_crc32": crc})


@releasing
def _pieces(batches: Iterator[pa.RecordBatch], source, end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    tokenizer, end = _tokenizer(source.value), end_id.to_bytes(4, "little")
    cut, n_words = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS):
            part = batch.slice(at, TEXTS)
            words, first = tokenizer.cut(part.column(1))
            cut.append((part.column(0).to_pylist(), words, first))
            n_words += len(words)
            if n_words >= WORDS:
                yield from _encoded(tokenizer, cut, end, capacity)
                cut, n_words = [], 0
    if cut:
        yield from _encoded(tokenizer, cut, end, capacity)


def best_configuration(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits into one sequence."""
    room = np.arange(capacity + 1)[None, :] - sizes[:, None]
    best, layers = np.zeros(capacity + 1), []
    for _ in range(capacity // int(sizes.min())):
        offered = np.where(room >= 0, best[np.maximum(room, 0)] + values[:, None], -1)
        choice = offered.argmax(0)
        better = offered[choice, np.arange(capacity + 1)]
        layers.append(np.where(better > best + 1e-12, choice, -1))
        best = np.maximum(best, better)
    counts, at = np.zeros(len(sizes)), capacity
    for layer in reversed(layers):
        if layer[at] >= 0:
            counts[layer[at]] += 1
            at -= int(sizes[layer[at]])
    return float(counts @ values), counts


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Configurations (columns) and how often to use each, for the fewest sequences in fractions."""
    columns = np.diag(capacity // sizes).astype(float)
    while True:
        prices = np.linalg.solve(columns.T, np.ones(len(sizes)))
        value, column = best_configuration(prices, sizes, capacity)
        used = np.linalg.solve(columns, demand)
        if value <= 1 + 1e-7:
            return columns, used
        change = np.linalg.solve(columns, column)
        ratio = np.full(len(sizes), np.inf)
        np.divide(np.maximum(used, 0), change, out=ratio, where=change > 1e-9)
        columns[:, ratio.argmin()] = column


class Shelf:
    """Numbered items by size, with the largest or smallest of a size range at hand."""

    def __init__(self):
        self.items: dict[int, list[int]] = defaultdict(list)
        self.sizes = 0      # a bit for every size that has items

    def put(self, size: int, item: int) -> None:
        self.items[size].append(item)
        self.sizes |= 1 << size

    def take(self, size: int) -> int:
        item = self.items[size].pop()
        if not self.items[size]:
            self.sizes ^= 1 << size
        return item

    def largest(self, most: int) -> int:
        """The largest size present up to ``most``, or -1."""
        return (self.sizes & ((1 << (most + 1)) - 1)).bit_length() - 1

    def smallest(self, least: int) -> int:
        """The smallest size present from ``least`` on, or -1."""
        found = self.sizes >> least
        return least + (found & -found).bit_length() - 1 if found else -1


def pack(lengths: np.ndarray, capacity: int, sizes: int = SIZES) -> np.ndarray:
    """A sequence number for each length, such that no sequence exceeds ``capacity``."""
    sequence = np.full(len(lengths), -1, dtype=np.int64)
    pieces, rooms, n = Shelf(), Shelf(), 0
    large = -np.sort(-lengths[lengths * 8 >= capacity])
    for item, length in enumerate(lengths.tolist()):
        pieces.put(length, item)
    if len(large):
        groups = np.array_split(large, min(sizes, len(large)))
        rounded = np.array([g[0] for g in groups], dtype=np.int64)
        columns, used = configurations(rounded, np.array([len(g) for g in groups], dtype=float), capacity)
        for column, times in zip(columns.T.round().astype(int), np.floor(PLANNED * used + 1e-9).astype(int), strict=True):
            places = np.repeat(rounded, column).tolist()
            for _ in range(times):
                # Actual pieces take the places; the last place goes to the one that fills it best.
                room = capacity
                for k, place in enumerate(places):
                    length = pieces.largest(room if k == len(places) - 1 else place)
                    if length > 0:
                        sequence[pieces.take(length)] = n
                        room -= length
                if room < capacity:
                    rooms.put(room, n)
                    n += 1
    while pieces.sizes:
        length = pieces.largest(capacity)
        room = rooms.smallest(length)
        if room < 0:
            room, k, n = capacity, n, n + 1
        else:
            k = rooms.take(room)
        sequence[pieces.take(length)] = k
        rooms.put(room - length, k)
    return sequence


def _packed(group: pd.DataFrame, capacity: int) -> pd.DataFrame:
    group = group.sort_values(["doc_id", "piece"], ignore_index=True)
    sequence = pack(group["length"].to_numpy(), capacity)
    group["sequence_id"] = group["bin"].astype("int64") * (1 << 32) + sequence
    group["offset"] = group.groupby("sequence_id")["length"].cumsum() - group["length"]
    return group.drop(columns="bin")


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per piece of a document: where it lies in which training sequence.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it), ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``. A document is its ids followed by ``end_id``;
    only documents longer than ``capacity`` are cut, into full pieces after a first one that may
    be shorter. Null and empty texts consist of the end id alone. ``tokenizer_path`` names a
    tokenizer file in JSON on the driver. Ids must be unique and not null. An empty table gives an
    empty result. Other columns are ignored, whatever their names.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        source = documents.sparkSession.sparkContext.broadcast(file.read())
    docs = on_workers(documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")))
    pieces = stored(docs.mapInArrow(
        lambda b: _pieces(b, source, end_id, capacity),
        "doc_id long, piece int, start long, length long, ids_crc32 long"), "pieces", SMALL_BATCHES)
    groups = max(1, round(pieces.where(F.col("length") < capacity).count() / GROUP_PIECES))
    dealt = pieces.withColumn("bin", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("int"))
    return dealt.groupBy("bin").applyInPandas(
        lambda group: _packed(group, capacity),
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
