"""Passages of 50 or more words that occur in several documents, found from sparse suffixes.

The suffixes at all words of a corpus are too many to compare. It is enough to keep those that
begin at minimisers: among every 20 neighbouring positions, the one whose next 31 words have
the smallest hash. The choice depends on the words alone, so a passage of 50 words is entered at
the same word in every document that holds it, with 31 words of the passage still ahead.

Suffixes that begin with the same 31 words are found by a hash of these words. To sort the suffixes and
compare neighbours would lose passages: the neighbour that agrees longest to the right may differ
on the left, where a suffix further off agrees. So every passage of exactly 50 words around a
matched suffix is compared with all others, again by hash, and those that recur are joined to
spans. No group of equal passages has to fit into one task. The first occurrence, by document id
and position, counts as the original.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrays import Texts, gram_hashes, slices
from quarry.llm.bits import empty_table, holds, with_bits
from quarry.llm.storage import SMALL_BATCHES, on_workers, stored
from quarry.llm.workers import releasing

PASSAGE_WORDS = 50
SUFFIX_WORDS = 31
#: Bits for each matched suffix in the table that tasks receive, and the table's greatest size as a power of two.
MATCH_BITS = 512
MOST_BITS = 27


def _sliding(values: np.ndarray, width: int, least) -> np.ndarray:
    """The least (or, with ``np.maximum``, greatest) of every ``width`` neighbours."""
    have, span = values, 1
    while span < width:
        step = min(span, width - span)
        have = least(have[:-step], have[step:])
        span += step
    return have


def minimisers(keys: np.ndarray, valid: np.ndarray, width: int) -> np.ndarray:
    """Positions whose key is the smallest of some ``width`` neighbours that are all valid."""
    if len(keys) < width:
        return np.empty(0, dtype=np.int64)
    smallest = _sliding(keys, width, np.minimum)
    smallest[~_sliding(valid, width, np.logical_and)] = 0
    padded = np.concatenate([np.zeros(width - 1, np.uint64), smallest, np.zeros(width - 1, np.uint64)])
    return np.flatnonzero((_sliding(padded, width, np.maximum) == keys) & valid & (keys > 0))


def _grams(texts: Texts, n: int):
    """Hashes of every n words, whether they lie in one text, and the words' places."""
    starts, ends, first = texts.word_spans()
    hashes = gram_hashes(texts.span_hashes(starts, ends), n)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    return hashes, owner[n - 1:] == owner[:len(hashes)], owner, starts, ends, first


@releasing
def _suffixes(batches: Iterator[pa.RecordBatch], passage: int, suffix: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column(1)):
            keys, valid, owner, _, _, first = _grams(texts, suffix)
            at = minimisers(keys, valid, passage - suffix + 1)
            yield pa.record_batch({
                "key": keys[at].view(np.int64),
                "doc_id": batch.column(0).take(pa.array(owner[at] + texts.first))})


@releasing
def _passages(batches: Iterator[pa.RecordBatch], passage: int, suffix: int, matched) -> Iterator[pa.RecordBatch]:
    """Every passage of the full length that holds the beginning of a suffix whose bit ``matched`` has set."""
    reach = passage - suffix
    for batch in batches:
        for texts in slices(batch.column(1)):
            keys, valid, *_ = _grams(texts, suffix)
            at = minimisers(keys, valid, reach + 1)
            at = at[holds(matched.value, keys[at])]
            keys, valid, owner, starts, ends, first = _grams(texts, passage)
            if not len(at) or not len(keys):
                continue
            near = np.zeros(len(starts) + 1, dtype=np.int32)
            np.add.at(near, np.maximum(at - reach, 0), 1)
            np.add.at(near, at + 1, -1)
            at = np.flatnonzero((np.cumsum(near)[:len(keys)] > 0) & valid)
            begin = texts.offsets[owner[at]]
            yield pa.record_batch({
                "key": keys[at].view(np.int64),
                "doc_id": batch.column(0).take(pa.array(owner[at] + texts.first)),
                "word": (at - first[owner[at]]).astype(np.int32),
                "start": (starts[at] - begin).astype(np.int64), "end": (ends[at + passage - 1] - begin).astype(np.int64)})


@releasing
def _spans(batches: Iterator[pa.RecordBatch], passage: int) -> Iterator[pa.RecordBatch]:
    """Join overlapping passages of a document that are all originals or all repeats."""
    for batch in batches:
        rows = batch.column(2)
        word, start, end, first_doc = (c.to_numpy() for c in rows.flatten().flatten())
        owner = np.repeat(np.arange(len(rows)), rows.value_lengths().to_numpy())
        new = np.ones(len(word), dtype=bool)
        new[1:] = (owner[1:] != owner[:-1]) | (word[1:] >= word[:-1] + passage)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(word)) - 1 if len(word) else first
        of = pa.array(owner[first])
        yield pa.record_batch({
            "doc_id": batch.column(0).take(of), "start_byte": start[first], "end_byte": end[last],
            "n_words": word[last].astype(np.int64) + passage - word[first], "original": batch.column(1).take(of),
            "original_doc_id": first_doc[first]})


def repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      passage: int = PASSAGE_WORDS, suffix: int = SUFFIX_WORDS) -> DataFrame:
    """The spans of each document that lie in passages shared with other documents.

    Columns: ``doc_id``, ``start_byte`` and ``end_byte`` (in the text's UTF-8), ``n_words``,
    ``original`` and ``original_doc_id``. Every sequence of at least ``passage`` words that two
    documents share is covered, in both: once as the original, in the document with the least
    id, else as a repeat. Words are runs of characters other than ASCII white space, compared
    exactly. Passages that recur within one document only are not reported. Null and short
    texts have no spans. Ids must be unique and not null. An empty table gives an empty result.
    Other columns are ignored, whatever their names.
    """
    docs = on_workers(documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")))
    def shared(rows):
        found = rows.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
        return found.where("a < b").select("key", F.col("a").alias("first_doc"))

    # Texts are read twice, but never shuffled: a table of bits tells each task which suffixes have a match.
    suffixes = docs.mapInArrow(lambda b: _suffixes(b, passage, suffix), "key long, doc_id long")
    matches = stored(shared(suffixes).select("key"), "matched-suffixes", SMALL_BATCHES)
    bits = with_bits(empty_table(MATCH_BITS * matches.count(), MOST_BITS), matches)
    matched = docs.sparkSession.sparkContext.broadcast(bits)
    passages = stored(docs.mapInArrow(
        lambda b: _passages(b, passage, suffix, matched), "key long, doc_id long, word int, start long, end long"),
        "passages", SMALL_BATCHES)
    matched.destroy()
    marked = passages.join(shared(passages), "key").withColumn("original", F.col("doc_id") == F.col("first_doc"))
    return marked.groupBy("doc_id", "original").agg(
        F.sort_array(F.collect_list(F.struct("word", "start", "end", "first_doc"))).alias("rows")).mapInArrow(
        lambda b: _spans(b, passage), "doc_id long, start_byte long, end_byte long, n_words long, "
                                      "original boolean, original_doc_id long")


@releasing
def _cut(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, left = [], []
        for text, spans in zip(batch.column(column).to_pylist(), batch.column(batch.num_columns - 1).to_pylist(),
                               strict=True):
            if spans:
                data, at, kept = text.encode(), 0, []
                for span in spans:
                    kept.append(data[at:max(at, span["start_byte"])])
                    at = max(at, span["end_byte"])
                text = b"".join([*kept, data[at:]]).decode()
            texts.append(text)
            left.append(not spans or bool(text.encode().split()))
        columns = batch.columns[:-1]
        columns[column] = pa.array(texts, batch.schema.field(column).type)
        yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1]).filter(pa.array(left, pa.bool_()))


def remove_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut repeated passages out of all documents but the one that holds the original.

    Columns stay as they are. A document that consisted of repeats alone is dropped.
    """
    spans = repeated_passages(documents, id_col, text_col).where("not original").groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start_byte", "end_byte"))).alias("repeated spans"))
    joined = documents.join(spans, documents[id_col] == spans["doc_id"], "left").select(
        *(documents[c] for c in documents.columns), spans["repeated spans"])
    return on_workers(joined).mapInArrow(
        lambda b, at=documents.columns.index(text_col): _cut(b, at), documents.schema)
