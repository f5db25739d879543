"""Quality rules: text statistics, and perplexity under a character model of the corpus itself.

Spark counts all byte 5-grams of the corpus and, from them, in how many contexts each shorter
gram occurs. These give an interpolated modified Kneser-Ney model. Every gram's probability is
worked out in Spark once; the model is then a sorted array of grams with one array of log
probabilities beside it, for each order. Grams are held in full, never as short hashes, so a new
gram is told from a known one however large the corpus is. The model takes 12 bytes for each
distinct gram and context and is sent to every task.

A document's perplexity is compared with those of its language: far above the usual range lies
garbled text, far below it text that repeats itself.

Each text is judged by what the others hold: a gram counts as often as it occurs outside the text
that holds most of it. One that a single text holds is new to the model, so garbled texts never
make themselves familiar, however few or many there are.

A text that occurs often would look more familiar than all others and shift the usual range.
Copies and near copies therefore share the weight of one document, in the model and in the range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrays import IS_WORD, Texts, gram_hashes, mix, slices
from quarry.llm.bits import empty_table, holds, with_bits
from quarry.llm.storage import SMALL_BATCHES, on_workers, stored
from quarry.llm.workers import releasing

ORDER = 5
#: Quartile distances beyond the quartiles up to which a perplexity is usual.
BAND = 6.0
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Bytes of text, white space aside, that a shingle spans when copies are looked for: about five words.
SHINGLE_BYTES = 24
#: Keys by which a text finds its copies. A near copy escapes only if its changes hit all of them.
COPY_KEYS = 4
#: Bits for each copied text in the table that tells tasks which texts may have copies, and most bits in all (16 MB).
COPIED_BITS = 16
MOST_BITS = 27
#: Characters whose number is reported as symbols.
SYMBOLS = b"#*$%&|<>"

_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS, np.uint8))
_WORD_CHARACTER = np.ones(256, dtype=bool)
_WORD_CHARACTER[[9, 10, 11, 12, 13, 32]] = False
_WORD_CHARACTER[0x80:0xC0] = False      # only the first byte of a character counts


def gram_codes(data: np.ndarray, n: int) -> np.ndarray:
    """Every n consecutive bytes as one number, the first byte highest."""
    m = max(0, len(data) - n + 1)
    code = np.zeros(m, dtype=np.uint64)
    for k in range(n):
        code = code << np.uint64(8) | data[k:k + m]
    return code


def copy_keys(texts: Texts, codes: np.ndarray) -> np.ndarray:
    """The keys of each text: its smallest shingle under several hash functions.

    Two texts agree in a key with a probability equal to the similarity of their shingle sets.
    White space and the case of A-Z play no part. A text too short for a shingle has its code.
    """
    solid = IS_WORD[texts.data]
    offsets = np.concatenate([[0], np.cumsum(solid)])[texts.offsets]
    dense = Texts(texts.first, texts.data[solid], offsets)
    starts = np.arange(max(0, len(dense.data) - SHINGLE_BYTES + 1))
    hashes = dense.span_hashes(starts, starts + SHINGLE_BYTES, lower=True)
    begin, end = offsets[:-1], offsets[1:] - SHINGLE_BYTES + 1
    long = end > begin
    spans = np.stack([begin[long], end[long]], axis=1).ravel()
    keys = np.repeat(codes[:, None], COPY_KEYS, axis=1)
    for k in range(COPY_KEYS if len(spans) else 0):
        keys[long, k] = np.minimum.reduceat(np.append(hashes, np.uint64(0)), spans)[::2].view(np.int64)
        hashes = mix(hashes + np.uint64(1))
    return keys


@releasing
def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column(1)):
            codes = batch.column(0).slice(texts.first, len(texts))
            keys = copy_keys(texts, codes.to_numpy())
            yield pa.record_batch({"code": codes, "keys": pa.array(list(keys), pa.list_(pa.int64()))})


def copied_texts(texts: DataFrame) -> DataFrame:
    """How often texts occur that have copies or near copies: ``code`` and ``copies``.

    ``texts`` holds ``code``, a hash of the text, and ``text``. Of the numbers of rows that share a
    key with a text, the largest counts: near copies that count as several documents would make
    each other familiar. Documents that quote a common passage at length may count for less, too;
    others that quote it have all keys elsewhere and count in full.
    """
    distinct = stored(on_workers(texts.select("code", "text")).mapInArrow(
        _keys, "code long, keys array<long>").groupBy("code", "keys").agg(F.count("*").alias("n")),
        "copy-keys", SMALL_BATCHES)
    keyed = distinct.select("code", "n", F.posexplode("keys").alias("k", "key"))
    shared = stored(keyed.groupBy("k", "key").agg(F.sum("n").alias("copies")).where("copies > 1"), "shared-keys")
    return stored(keyed.join(shared, ["k", "key"]).groupBy("code").agg(F.max("copies").alias("copies")), "copies")


def text_grams(texts: Texts, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The 5-grams of each text: gram, weighted count and plain count. None reaches into the next text."""
    codes = gram_codes(texts.data, ORDER)
    own = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(texts.offsets))
    inside = own[:len(codes)] == own[len(own) - len(codes):]
    keys, n = np.unique((own[:len(codes)] << np.uint64(8 * ORDER) | codes)[inside], return_counts=True)
    return keys & np.uint64((1 << 8 * ORDER) - 1), n * weights[keys >> np.uint64(8 * ORDER)], n


def _added_up(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each gram once, with the sum of its counts and the largest count in one text."""
    gram, n, most = (np.concatenate(column) for column in zip(*parts, strict=True))
    order = np.argsort(gram)
    gram = gram[order]
    first = np.flatnonzero(np.diff(gram, prepend=~gram[:1]))
    if not len(first):
        return gram, n, most
    return gram[first], np.add.reduceat(n[order], first), np.maximum.reduceat(most[order], first)


@releasing
def _counts(batches: Iterator[pa.RecordBatch], copied=None) -> Iterator[pa.RecordBatch]:
    """The task's own counts of all 5-grams, merged whenever many have gathered.

    Rows hold a text's code, the text and its weight. Texts that ``copied`` may hold are left out.
    """
    parts, fresh = [], 0
    for batch in batches:
        if copied is not None:
            batch = batch.filter(pa.array(~_may_be_copied(batch, copied)))
        for texts in slices(batch.column(1)):
            parts.append(text_grams(texts, batch.column(2).slice(texts.first, len(texts)).to_numpy()))
            fresh += len(parts[-1][0])
            if fresh > 1 << 20:
                parts, fresh = [_added_up(parts)], 0
                if len(parts[0][0]) > 1 << 21:
                    yield _gram_rows(*parts.pop())
    if parts:
        yield _gram_rows(*_added_up(parts))


def _gram_rows(gram: np.ndarray, n: np.ndarray, most: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"gram": gram.view(np.int64), "n": n, "most": most})


def _may_be_copied(batch: pa.RecordBatch, copied) -> np.ndarray:
    return holds(copied.value, batch.column(0).to_numpy().view(np.uint64))


def gram_counts(texts: DataFrame, copied: DataFrame) -> DataFrame:
    """How often each 5-gram occurs outside the text that holds most of it: ``gram`` and ``n``, none of them 0.

    ``texts`` holds ``code`` and ``text``; ``copied`` is that of ``copied_texts``. Most texts are
    counted where they are read. Only those that a small table of bits takes for copied are shuffled,
    equal ones as one row, to divide their counts by their copies.
    """
    bits = with_bits(empty_table(COPIED_BITS * copied.count(), MOST_BITS), copied.select(F.col("code").alias("key")))
    bits = texts.sparkSession.sparkContext.broadcast(bits)
    texts = on_workers(texts.select("code", "text"))
    grouped = texts.mapInArrow(
        lambda batches: (b.filter(pa.array(_may_be_copied(b, bits))) for b in batches), "code long, text string",
    ).groupBy("code").agg(F.first("text").alias("text"), F.count("*").alias("rows"))
    weighted = grouped.join(copied, "code", "left").select(
        "code", "text", (F.col("rows") / F.coalesce("copies", "rows")).alias("weight"))
    schema = "gram long, n double, most long"
    counts = texts.withColumn("weight", F.lit(1.0)).mapInArrow(lambda b: _counts(b, bits), schema).unionByName(
        weighted.mapInArrow(_counts, schema))
    return counts.groupBy("gram").agg((F.round(F.sum("n")).cast("long") - F.max("most")).alias("n")).where("n > 0")


def _order(counts: DataFrame, lower: DataFrame | None, n: int) -> DataFrame:
    """Probabilities of the n-grams and the share their contexts leave to shorter ones.

    ``counts`` holds ``gram`` and ``n``; ``lower`` the finished next lower order.
    """
    few = counts.where("n <= 4").groupBy("n").count().collect()
    have = {r["n"]: r["count"] for r in few}
    n1, n2, n3, n4 = (max(1, have.get(k, 0)) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    d1, d2, d3 = (min(k - 0.05, max(0.05, k - (k + 1) * y * b / a))
                  for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))
    discount = F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)
    rows = counts.withColumn("context", F.shiftright("gram", 8)).withColumn("discount", discount)
    contexts = rows.groupBy("context").agg(F.sum("n").alias("total"), F.sum("discount").alias("left"))
    rows = rows.join(contexts, "context").withColumn("left", F.col("left") / F.col("total"))
    own = (F.col("n") - F.col("discount")) / F.col("total")
    if lower is None:
        return rows.select("gram", "context", "left", (own + F.col("left") / 256).alias("p"))
    rows = rows.withColumn("rest", F.col("gram").bitwiseAND((1 << 8 * (n - 1)) - 1))
    return rows.join(lower.select(F.col("gram").alias("rest"), F.col("p").alias("q")), "rest").select(
        "gram", "context", "left", (own + F.col("left") * F.col("q")).alias("p"))


def character_model(counts: DataFrame) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The model that follows from a stored table of 5-gram counts. Per order, shortest first, four arrays.

    Sorted grams with log probabilities, and sorted contexts with the log of the share that the
    context leaves to the next shorter gram.
    """
    by_order = {ORDER: counts}
    for n in range(ORDER - 1, 0, -1):
        by_order[n] = by_order[n + 1].groupBy(
            F.col("gram").bitwiseAND((1 << 8 * n) - 1).alias("gram")).agg(F.count("*").alias("n"))
    model, lower = [], None
    for n in range(1, ORDER + 1):
        lower = stored(_order(by_order[n], lower, n), f"order-{n}")
        arrays = []
        for key, value in (("gram", "p"), ("context", "left")):
            table = lower.groupBy(key).agg(F.log(F.first(value)).cast("float").alias("log")).toArrow()
            grams = table[key].to_numpy()
            order = np.argsort(grams)
            arrays += [grams[order].view(np.uint64), table["log"].to_numpy()[order]]
        model.append(tuple(arrays))
    return model


def look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The values of the wanted among sorted keys; NaN for those that are not there."""
    if not len(keys):
        return np.full(len(wanted), np.nan, dtype=np.float32)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], np.float32(np.nan))


class Scorer:
    """Log probabilities of bytes after their four predecessors."""

    def __init__(self, model):
        self.model = model

    def __call__(self, data: np.ndarray) -> np.ndarray:
        # Each distinct gram is looked up once, in sorted order, which keeps the search in cache.
        code, at = np.unique(gram_codes(data, ORDER), return_inverse=True)
        found = look_up(*self.model[-1][:2], code)
        open_ = np.flatnonzero(np.isnan(found))
        code, total = code[open_], np.zeros(len(open_), dtype=np.float32)
        for n in range(ORDER, 1, -1):
            # The gram is new: take what its context leaves, if that is known, and drop the first byte.
            total += np.nan_to_num(look_up(*self.model[n - 1][2:], code >> np.uint64(8)), nan=0.0)
            code = code & np.uint64((1 << 8 * (n - 1)) - 1)
            shorter = look_up(*self.model[n - 2][:2], code)
            known = ~np.isnan(shorter)
            found[open_[known]] = total[known] + shorter[known]
            open_, code, total = open_[~known], code[~known], total[~known]
        found[open_] = total - np.log(256)
        return found[at]


def statistics(texts: Texts) -> dict[str, np.ndarray]:
    """Words, characters, symbols, repeated lines and repeated words of each text."""
    starts, ends, first = texts.word_spans()
    words = np.diff(first)
    owner = np.repeat(np.arange(len(texts)), words)

    def per_text(flags):
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[texts.offsets])

    repeated = np.zeros(len(starts), dtype=bool)
    grams = gram_hashes(texts.span_hashes(starts, ends), 3)
    inside = np.flatnonzero(owner[2:] == owner[:-2]) if len(owner) > 2 else np.empty(0, np.int64)
    if len(inside):
        _, at, times = np.unique(mix(grams[inside] + owner[inside].astype(np.uint64)),
                                 return_inverse=True, return_counts=True)
        again = inside[times[at] > 1]
        for k in range(3):
            repeated[again + k] = True

    breaks = np.flatnonzero(texts.data == 10)
    line_starts = np.unique(np.concatenate([texts.offsets[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(texts.data)]
    line_ends = np.append(line_starts[1:], len(texts.data))
    line_ends -= np.isin(line_ends - 1, breaks, assume_unique=False) & (line_ends > line_starts)
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    line_owner = np.searchsorted(texts.offsets, line_starts, side="right") - 1
    lines = mix(texts.span_hashes(line_starts, line_ends) + line_owner.astype(np.uint64))
    unique = np.unique(lines, return_index=True)[1]
    n = len(texts)
    return {
        "n_words": words, "word_chars": per_text(_WORD_CHARACTER[texts.data]),
        "n_symbols": per_text(_SYMBOL[texts.data]),
        "n_dup_lines": np.bincount(line_owner, minlength=n) - np.bincount(line_owner[unique], minlength=n),
        "n_repeat_words": np.bincount(owner[repeated], minlength=n)}


@releasing
def _scored(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    scorer = Scorer(model.value)
    for batch in batches:
        for texts in slices(batch.column(2)):
            logs = np.concatenate([[0], np.cumsum(scorer(texts.data), dtype=np.float64)])
            begin = np.minimum(texts.offsets[:-1], len(logs) - 1)
            end = np.minimum(np.maximum(texts.offsets[1:] - ORDER + 1, begin), len(logs) - 1)
            with np.errstate(invalid="ignore", divide="ignore"):
                loss = (logs[begin] - logs[end]) / (end - begin)
            columns = {k: v.astype(np.int64) for k, v in statistics(texts).items()}
            yield pa.record_batch({
                "doc_id": batch.column(0).slice(texts.first, len(texts)),
                "lang": batch.column(1).slice(texts.first, len(texts)),
                "code": batch.column(3).slice(texts.first, len(texts)), **columns,
                "loss": pa.array(loss, from_pandas=True)})


def quality(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
            band: float = BAND) -> DataFrame:
    """Per document: statistics, perplexity and whether the rules keep it.

    Columns: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept``, ``perplexity``, ``lower`` and ``upper``. A
    document fails the base rules with fewer than 50 words, or when more than half of its words
    lie in three-word windows that occur again in it. It is kept if it passes them and its
    perplexity lies within its language's band, which reaches ``band`` quartile distances beyond
    the quartiles of all its documents that pass the base rules, and further where these are few. Copies and near copies together
    weigh as much as one document in the model and the quartiles, and each is judged like any
    other. Null languages form a group of their own. Null texts count as empty: no words, no
    perplexity. Repeated rows stay repeated, and an empty table gives an empty result. Other columns
    are ignored, whatever their names.
    """
    docs = documents.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(lang_col), F.lit("")).alias("lang"),
                            F.col(text_col).alias("text"), F.xxhash64(text_col).alias("code"))
    copied = copied_texts(docs)
    copies = F.coalesce("copies", F.lit(1))
    counts = stored(gram_counts(docs, copied), "grams", SMALL_BATCHES)
    model = documents.sparkSession.sparkContext.broadcast(character_model(counts))
    numbers = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = stored(on_workers(docs).mapInArrow(
        lambda b: _scored(b, model),
        f"doc_id {id_type}, lang string, code long, {', '.join(f'{c} long' for c in numbers)}, loss double"), "scored", SMALL_BATCHES)
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    scored = scored.withColumn("base_failed", failed)
    # Rounded, a language has some ten thousand different values at most, however many documents.
    weight = F.greatest(F.lit(1), F.round((1 << 20) / copies).cast("long"))
    quartiles = scored.where("not base_failed").join(copied, "code", "left").groupBy("lang").agg(
        F.percentile(F.round("loss", 4), [0.25, 0.75], weight).alias("q"), F.sum(1 / copies).alias("documents"))
    # Few documents tell little about what is usual: one leaves a whole unit open, a hundred a hundredth.
    spread = (F.greatest(F.col("q")[1] - F.col("q")[0], F.lit(0.01)) + 1 / F.col("documents")) * band
    # Stored, its size is known, so Spark can send it to the tasks and a common language stays spread out.
    bands = stored(quartiles.select(
        "lang", (F.col("q")[0] - spread).alias("lo"), (F.col("q")[1] + spread).alias("hi")), "bands")
    usual = F.coalesce(F.col("loss").between(F.col("lo"), F.col("hi")), F.lit(False))
    return scored.join(bands, "lang", "left").select(
        "doc_id", *numbers, "base_failed", (~F.col("base_failed") & usual).alias("kept"),
        F.exp("loss").alias("perplexity"), F.exp("lo").alias("lower"), F.exp("hi").alias("upper"))
