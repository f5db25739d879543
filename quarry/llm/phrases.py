"""Phrases that occur far more often than their parts suggest, by dynamic itemset counting.

Texts are dealt into shards, which are scanned in a cycle. A phrase is counted from the moment both its
first and its last words but one (the two subphrases that are one word shorter) have been seen often
enough, and stops after one full cycle, when it has met every shard once. Phrases of all lengths are
thus counted side by side, and most are complete soon after the first cycle, instead of one pass over
all texts for each length.

Tasks learn which subphrases were seen often enough from a table of bits. It has a fixed size and may
say yes where it should say no. Such a phrase is counted a little early, for exactly one cycle like
any other, so counts are exact and only the work grows when the table fills up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.arrays import LOWER, Texts, mix, slices
from quarry.llm.bits import empty_table, holds, with_bits
from quarry.llm.storage import PRUNE_TEXTS, SMALL_BATCHES, on_workers, shared_path, stored
from quarry.session import session_conf

SHARDS = 3
#: Greatest size of the table of bits as a power of two: 2**27 bits are 16 MB.
MOST_BITS = 27

#: What kind each byte is: part of a word, a space or tab, or the end of a piece.
WORD, SPACE, END = 0, 1, 2
KINDS = np.zeros(256, dtype=np.uint8)
KINDS[[9, 32]] = SPACE
KINDS[[10, 11, 12, 13, *b".,;:!?"]] = END

#: One text in so many is enough to spell most frequent phrases; all texts are read for the others.
FEW = 32

COUNTS = "key long, second int, n long"
_FRESH_ROWS = 1 << 21
_SLICE_WORDS = 1 << 17


class Words:
    """The words of a slice of texts as numbers, with a 0 wherever a piece ends."""

    def __init__(self, texts: Texts, seeds: np.ndarray):
        """``seeds`` holds a number for each text's language; words of different languages never share a key."""
        self.texts = texts
        self.starts, self.ends, firsts = texts.word_spans(KINDS == WORD)
        self.text_of = np.repeat(np.arange(len(texts)), np.diff(firsts))
        ended = np.concatenate([[0], np.cumsum(KINDS[texts.data] == END)])
        last = np.ones(len(self.starts), dtype=bool)
        last[:-1] = (ended[self.ends[:-1]] != ended[self.starts[1:]]) | (self.text_of[:-1] != self.text_of[1:])
        self.places = np.arange(len(last)) + np.cumsum(last) - last
        self.keys = np.zeros(len(last) + np.count_nonzero(last), dtype=np.uint64)
        found = mix(texts.span_hashes(self.starts, self.ends, lower=True) ^ seeds[self.text_of])
        self.keys[self.places] = np.maximum(found, np.uint64(1))

    def spell(self, words: np.ndarray, length: int) -> list[bytes]:
        """The lower-cased phrases of ``length`` words that begin at the given words, joined by single spaces."""
        data = LOWER[self.texts.data]
        spans = [(self.starts[words + i].tolist(), self.ends[words + i].tolist()) for i in range(length)]
        parts = [[data[start:end].tobytes() for start, end in zip(*span)] for span in spans]
        return [b" ".join(phrase) for phrase in zip(*parts)]


def phrases_due(words: np.ndarray, longest: int, frequent: np.ndarray, before: np.ndarray | None):
    """Per length: where the phrases to count begin, their keys, and a second part of the keys.

    ``words`` are the keys of ``Words``. A phrase is due if the bits of ``frequent`` hold its subphrases and, in turn,
    theirs, unless those of ``before`` do so too. Without ``before``, all that ``frequent`` admits are due.
    """
    size = len(words)
    keys, is_open = words, words != 0
    was_open = is_open if before is not None else np.zeros(size, dtype=bool)
    at = np.flatnonzero(is_open & ~was_open)
    yield at, words[at], np.zeros(len(at), dtype=np.int32)
    for length in range(2, longest + 1):
        at = np.flatnonzero(is_open)
        known, was_known = np.zeros(size + 1, dtype=bool), np.zeros(size + 1, dtype=bool)
        known[at] = holds(frequent, keys[at])
        is_open = known[:-1] & known[1:]
        if before is not None:
            at = np.flatnonzero(was_open)
            was_known[at] = holds(before, keys[at])
            was_open = was_known[:-1] & was_known[1:]
        at = np.flatnonzero(is_open)
        longer = np.zeros(size, dtype=np.uint64)
        longer[at] = mix(keys[at] * np.uint64(0x9E3779B97F4A7C15) + words[at + length - 1])
        at = np.flatnonzero(is_open & ~was_open)
        second = mix(keys[at] ^ (words[at + length - 1] << np.uint64(1)))
        keys = longer
        yield at, keys[at], (second >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _word_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each slice of texts: the keys of its words."""
    for batch in batches:
        seeds = batch.column(1).to_numpy().view(np.uint64)
        for texts in slices(batch.column(0)):
            keys = Words(texts, seeds[texts.first:]).keys.view(np.int64)
            yield pa.record_batch({"words": pa.ListArray.from_arrays([0, len(keys)], pa.array(keys))})


def _merged(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
    keys, seconds, counts = (np.concatenate(column) for column in zip(*parts))
    found, first, at = np.unique(keys, return_index=True, return_inverse=True)
    return found, seconds[first], np.bincount(at, weights=counts, minlength=len(found)).astype(np.int64)


def _counts(longest: int, frequent, before):
    """A task's counts of the phrases due in this scan, merged whenever many have gathered."""
    def record(part):
        key, second, n = part
        return pa.record_batch({"key": key.view(np.int64), "second": second, "n": n})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, fresh = [], 0
        for batch in batches:
            words = batch.column(0).flatten().to_numpy().view(np.uint64)
            for first in range(0, len(words), _SLICE_WORDS):
                # Phrases begin in the slice and may run on after it.
                part = words[first:first + _SLICE_WORDS + longest - 1]
                due = [(keys[at < _SLICE_WORDS], second[at < _SLICE_WORDS]) for at, keys, second in
                       phrases_due(part, longest, frequent.value, before.value if before else None)]
                keys = np.concatenate([keys for keys, _ in due])
                parts.append((keys, np.concatenate([second for _, second in due]), np.ones(len(keys), dtype=np.int64)))
                fresh += len(keys)
                if fresh > _FRESH_ROWS:
                    parts, fresh = [_merged(parts)], 0
                    if len(parts[0][0]) > _FRESH_ROWS:
                        yield record(parts.pop())
        if parts:
            yield record(_merged(parts))

    return count


def _spelled(longest: int, frequent, wanted):
    """The text of every phrase that the bits of ``wanted`` hold, about once per task.

    Rows without a phrase give the number of words of a language instead.
    """
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.empty(0, dtype=np.uint64)
        for batch in batches:
            seeds = batch.column(1).to_numpy().view(np.uint64)
            for texts in slices(batch.column(0)):
                words = Words(texts, seeds[texts.first:])
                langs = batch.column(2).slice(texts.first, len(texts))
                fresh = [seen]
                for length, (at, keys, second) in enumerate(phrases_due(words.keys, longest, frequent.value, None), 1):
                    known = np.flatnonzero(holds(wanted.value, keys))
                    keys, first = np.unique(keys[known], return_index=True)
                    place = np.minimum(np.searchsorted(seen, keys), max(len(seen) - 1, 0))
                    new = seen[place] != keys if len(seen) else np.ones(len(keys), dtype=bool)
                    keys, first = keys[new], known[first[new]]
                    begins = np.searchsorted(words.places, at[first])
                    fresh.append(keys)
                    yield pa.record_batch({
                        "key": keys.view(np.int64), "second": second[first],
                        "lang": langs.take(pa.array(words.text_of[begins])), "words": pa.array(np.full(len(keys), length)),
                        "phrase": pa.array(words.spell(begins, length), pa.binary()).cast(pa.string())})
                seen = np.sort(np.concatenate(fresh if len(seen) < _FRESH_ROWS else fresh[1:]))
                totals = pa.table({"lang": langs, "n": np.bincount(words.text_of, minlength=len(texts))}).group_by(
                    "lang").aggregate([("n", "sum")]).combine_chunks().to_batches()
                for total in totals:
                    empty = pa.nulls(len(total))
                    yield pa.record_batch({
                        "key": empty.cast(pa.int64()), "second": empty.cast(pa.int32()), "lang": total["lang"],
                        "words": total["n_sum"], "phrase": empty.cast(pa.string())})

    return spell


def _deal(texts: DataFrame, shards: int) -> DataFrame:
    """Write the keys of all words, in slices dealt to shards: ``words, shard``."""
    spark = texts.sparkSession
    path = shared_path(spark, "phrase-shards")
    with session_conf(spark, SMALL_BATCHES):
        # Numbers that repeat often are stored as places in a dictionary, which is given the room for it.
        (texts.select("text", "seed").mapInArrow(_word_keys, "words array<long>")
         .withColumn("shard", F.monotonically_increasing_id() % shards)
         .write.partitionBy("shard").option("parquet.dictionary.page.size", 8 << 20).parquet(path))
    return spark.read.schema("words array<long>, shard int").parquet(path)


def _totals(spark: SparkSession, scans: list[str], least: int, shards: int) -> DataFrame:
    """The phrases that the given scans met ``least`` times or more together: ``key, second, f``."""
    counts = spark.read.schema(COUNTS).parquet(*scans)
    # A phrase is counted in ``shards`` scans, so that one of them holds at least its share of a frequent one.
    likely = stored(counts.where(F.col("n") * shards >= least).select("key", "second").distinct(), "likely-phrases")
    # The second condition always holds; it tells Spark that a Bloom filter of these keys is worth building.
    return (counts.join(likely.where(F.col("key") >= -(1 << 63)), ["key", "second"])
            .groupBy("key", "second").agg(F.sum("n").alias("f")).where(F.col("f") >= least))


def _counted(texts: DataFrame, least: int, longest: int, shards: int, most_bits: int) -> tuple[DataFrame, np.ndarray]:
    """Scan the shards in a cycle until every phrase has met each of them.

    Returns the keys and counts of the frequent ones, and the table of bits that holds them.
    """
    spark = texts.sparkSession
    dealt = _deal(texts, shards)
    words = dealt.agg(F.sum(F.size("words"))).first()[0] or 0
    # Four bits for each phrase that could be frequent.
    known, sent, scans = [empty_table(4 * longest * words // least, most_bits)], [], []
    # Phrases that the bits already held one cycle ago have been counted in full.
    while len(scans) < shards or not np.array_equal(known[-1], known[-1 - shards]):
        shard = len(scans) % shards
        sent.append(spark.sparkContext.broadcast(known[-1]))
        before = sent.pop(0) if len(sent) > shards else None
        scans.append(shared_path(spark, "phrase-counts"))
        with session_conf(spark, PRUNE_TEXTS):
            (dealt.where(F.col("shard") == shard).select("words").mapInArrow(_counts(longest, sent[-1], before), COUNTS)
             .groupBy("key", "second").agg(F.sum("n").alias("n")).write.parquet(scans[-1]))
            # What is still being counted was counted in the last cycle only.
            known.append(with_bits(known[-1], _totals(spark, scans[-shards:], least, shards)))
        if before:
            before.destroy()
    for bits in sent:
        bits.destroy()
    return stored(_totals(spark, scans, least, shards), "phrase-totals", PRUNE_TEXTS), known[-1]


def _names(texts: DataFrame, longest: int, known: np.ndarray, wanted: np.ndarray) -> DataFrame:
    """What the texts say of the wanted phrases: ``key, second, lang, total, words, phrase`` (see ``_spelled``)."""
    sent = [texts.sparkSession.sparkContext.broadcast(bits) for bits in (known, wanted)]
    found = texts.mapInArrow(_spelled(longest, *sent), "key long, second int, lang string, words long, phrase string")
    names = stored(found.groupBy("key", "second", "lang").agg(
        F.sum("words").alias("total"), F.max("words").alias("words"), F.first("phrase").alias("phrase")),
        "phrase-names", SMALL_BATCHES)
    for bits in sent:
        bits.destroy()
    return names


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = 5, shards: int = SHARDS,
                     most_bits: int = MOST_BITS) -> tuple[DataFrame, DataFrame]:
    """All phrases of 1 to ``longest`` words that a language holds ``least`` times or more, and how many words it has.

    Takes ``text`` and ``lang`` and returns two tables, ``lang, words, phrase, f`` and ``lang, n``. Phrases are in
    lower case (A to Z), with single spaces, and never cross punctuation or line ends. Overlapping
    occurrences count. A null language is called ``und``; null texts are empty.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    texts = on_workers(docs).select(F.coalesce("text", F.lit("")).alias("text"), F.xxhash64(lang).alias("seed"),
                                    lang.alias("lang"))
    totals, known = _counted(texts, least, longest, shards, most_bits)
    few = texts.where(F.monotonically_increasing_id() % FEW == 0)
    named = _names(few, longest, known, known).where("phrase is not null")
    missing = totals.join(named, ["key", "second"], "left_anti")
    rest = _names(texts, longest, known, with_bits(np.zeros_like(known), missing))
    # A phrase may be named twice, as the table of bits can ask for more than is missing.
    names = named.union(rest.where("phrase is not null")).drop("total").distinct()
    return (names.join(totals, ["key", "second"]).select("lang", "words", "phrase", "f"),
            rest.where("phrase is null and total > 0").select("lang", F.col("total").alias("n")))


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, shards: int = SHARDS,
                 most_bits: int = MOST_BITS) -> DataFrame:
    """The ``top`` phrases of each language that hold together best: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of two words or more that occurs ``a`` times is cut in two where its parts, with ``l`` and ``r``
    occurrences, make it least surprising among ``n`` words. Its score is 1000 * a * n / (l * r), rounded
    down, for the cut with the lowest one (of equal ones, the first). Phrases that never occur outside a
    longer frequent one are left out. Order: score and ``a`` descending, then the phrase by its bytes. See
    ``frequent_phrases`` for how texts are read; languages without a frequent phrase have no rows.
    """
    phrases, sizes = frequent_phrases(docs, least, longest, shards, most_bits)
    phrases = stored(phrases, "frequent-phrases")
    parts = F.split("phrase", " ")

    def span(first, length):
        return F.array_join(F.slice(parts, first, length), " ")

    several = phrases.where("words > 1")
    # A longer phrase as frequent as this one holds all its occurrences, and so does one that is one word longer.
    inner = F.array(*[span(F.lit(first), F.col("words") - 1) for first in (1, 2)])
    covered = several.where("words > 2").select("lang", "f", F.explode(inner).alias("phrase"))
    alone = several.join(covered, ["lang", "phrase", "f"], "left_anti")
    cuts = (alone.withColumn("k", F.explode(F.sequence(F.lit(1).cast("long"), F.col("words") - 1)))
            .select("lang", "phrase", F.col("f").alias("a"), "k", span(F.lit(1), F.col("k")).alias("left"),
                    span(F.col("k") + 1, F.col("words") - F.col("k")).alias("right")))
    counts = phrases.select("lang", "phrase", "f")
    cuts = (cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"])
            .join(counts.toDF("lang", "right", "r"), ["lang", "right"]).join(sizes, "lang"))
    exact = {c: F.col(c).cast("decimal(16,0)") for c in "alrn"}
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * exact["a"] * exact["n"], exact["l"] * exact["r"])
    best = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
            .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
