"""Toxicity scores from a small convolutional text classifier, trained in numpy.

A word's embedding is the sum of three hashed ones: of the word, and of its first four and six
bytes, so that unseen forms of a known word are understood. Filters of one to three words slide
over a text, each keeps its strongest response, and a logistic layer weighs them. Since only the
strongest position of a filter counts, a text of any length is read as a whole.

Languages differ in how strongly the filters respond, so the threshold between clean and toxic is
calibrated for each language on texts kept out of training; a text's language is itself
predicted from the text. Scores are shifted so that every language's threshold lies at 0.3.

All labelled texts count: three quarters are dealt into blocks, of whose models the average is taken,
and the others calibrate the thresholds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrays import Texts, slices
from quarry.llm.blocks import deal, summed
from quarry.llm.language import LanguageModel, held_out, train_language_model
from quarry.llm.storage import PRUNE_TEXTS, on_workers, rows_of, stored

SLOT_BITS = 16
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 6
THRESHOLD = 0.3
#: Passes over the texts if they fit into one block, and the fewest if they fill many.
PASSES, FEWEST_PASSES = 8, 2
#: Logits are told apart to this part of one when thresholds are chosen.
LOGIT_STEPS = 1024
_LETTER = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])


def word_slots(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Three embedding slots for every word, and where each text's words begin (one extra)."""
    starts, ends, first = texts.word_spans(_LETTER)
    shift = np.uint64(64 - SLOT_BITS)
    spans = (ends, np.minimum(ends, starts + 4), np.minimum(ends, starts + 6))
    slots = [(texts.span_hashes(starts, e, lower=True) >> shift).astype(np.int32) + (k << SLOT_BITS)
             for k, e in enumerate(spans)]
    return np.stack(slots, axis=1), first


class ToxicityModel:
    """Embeddings, filters and the weights of their strongest responses."""

    def __init__(self):
        rng = np.random.default_rng(0)
        self.embedding = rng.normal(0, 0.01, (3 << SLOT_BITS, DIMENSIONS)).astype(np.float32)
        self.filters = [rng.normal(0, 0.3, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.out = np.full(FILTERS * len(WIDTHS), 0.1, dtype=np.float32)
        self.bias = -2.0
        self.languages = LanguageModel([], np.ones(0), np.ones((0, 0)))
        self.thresholds: dict[str, float] = {}
        self.threshold = 0.0

    def responses(self, slots: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
        """Response of every filter at every position, for each width; 0 where it would leave the text."""
        words = self.embedding[slots[:, 0]] + self.embedding[slots[:, 1]] + self.embedding[slots[:, 2]]
        ends = first[1:][first[1:] > first[:-1]]
        found = []
        for filters in self.filters:
            total = words @ filters[0]
            for k in range(1, len(filters)):
                total[:-k] += words[k:] @ filters[k]
            for k in range(1, len(filters)):
                total[np.maximum(ends - k, 0)] = 0
            found.append(total)
        return found

    def pooled(self, slots: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The strongest response of every filter in each text; 0 where none is positive."""
        result = np.zeros((len(first) - 1, len(self.out)), dtype=np.float32)
        some = np.flatnonzero(first[1:] > first[:-1])
        if len(some):
            for j, found in enumerate(self.responses(slots, first)):
                result[some, j * FILTERS:(j + 1) * FILTERS] = np.maximum(
                    np.maximum.reduceat(found, first[some], axis=0), 0)
        return result

    def logits(self, slots: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self.pooled(slots, first) @ self.out + self.bias

    def start(self, rows: list[tuple[np.ndarray, int]]) -> None:
        """Let the first dimension begin as how much likelier a slot is in toxic texts."""
        seen = np.zeros((2, len(self.embedding)))
        total = np.array([1, 1])
        for slots, label in rows:
            seen[label, np.unique(slots)] += 1
            total[label] += 1
        rate = (seen + 0.5) / (total[:, None] + 1)
        trust = seen.sum(0) / (seen.sum(0) + 5)
        self.embedding[:, 0] = np.clip(np.log(rate[1] / rate[0]) * trust, -3, 3) / 3
        for filters in self.filters:
            filters[0, 0] = np.abs(filters[0, 0]) + 0.3

    def learn(self, rows: list[tuple[np.ndarray, int]], epochs: int = PASSES, rate: float = 0.05, batch: int = 8) -> None:
        """Gradient steps over a few texts at a time, with per-parameter rates.

        Only the strongest positions get gradients.
        """
        rng = np.random.default_rng(1)
        rows = [r for r in rows if len(r[0])]
        sums = [np.full_like(self.embedding, 1e-3), *(np.full_like(f, 1e-3) for f in self.filters),
                np.full_like(self.out, 1e-3)]
        for _ in range(epochs):
            order = rng.permutation(len(rows)).tolist()
            for at in range(0, len(order), batch):
                texts, labels = zip(*(rows[k] for k in order[at:at + batch]), strict=True)
                first = np.cumsum([0, *map(len, texts)])
                slots = np.concatenate(texts)
                found = self.responses(slots, first)
                where = [np.stack([r[a:b].argmax(0) + a for a, b in zip(first[:-1], first[1:], strict=True)])
                         for r in found]
                pooled = np.concatenate([np.maximum(np.take_along_axis(r, w, 0), 0)
                                         for r, w in zip(found, where, strict=True)], axis=1)
                error = (1 / (1 + np.exp(-np.clip(pooled @ self.out + self.bias, -30, 30))) - labels).astype(np.float32)
                back = error[:, None] * self.out * (pooled > 0)
                self.bias -= rate * 0.2 * float(error.sum())
                self._step(self.out, sums[-1], error @ pooled, rate)
                for j, filters in enumerate(self.filters):
                    pull = back[:, j * FILTERS:(j + 1) * FILTERS]
                    text, live = np.nonzero(pull)
                    if len(live):
                        self._pull(filters, sums[1 + j], sums[0], slots, where[j][text, live], live,
                                   pull[text, live, None], rate)

    def _pull(self, filters, filter_sums, word_sums, slots, at, live, pull, rate) -> None:
        """Move the filters ``live``, and the words under them from position ``at`` on, against ``pull``."""
        for i in range(len(filters)):
            own = slots[at + i]
            change = np.zeros((FILTERS, DIMENSIONS), dtype=np.float32)
            np.add.at(change, live, self.embedding[own].sum(1) * pull)
            to_words = np.repeat(filters[i][:, live].T * pull, own.shape[1], axis=0)
            self._step(filters[i], filter_sums[i], change.T, rate)
            moved, inverse = np.unique(own.ravel(), return_inverse=True)
            change = np.zeros((len(moved), DIMENSIONS), dtype=np.float32)
            np.add.at(change, inverse, to_words)
            word_sums[moved] += change * change
            self.embedding[moved] -= rate * change / np.sqrt(word_sums[moved])

    @staticmethod
    def _step(value, total, change, rate):
        total += change * change
        value -= rate * change / np.sqrt(total)

    def parameters(self) -> list[np.ndarray]:
        """Filters and output layer, which every text trains."""
        return [*self.filters, self.out, np.array([self.bias])]

    def calibrate(self, rows: list[tuple[str, float, int, int]]) -> None:
        """Thresholds from ``(language, logit, label, texts)``; a language without enough labels takes the common one."""
        self.threshold = best_threshold([r[1:] for r in rows])
        for name in {r[0] for r in rows}:
            own = [r[1:] for r in rows if r[0] == name]
            if sum(label * n for _, label, n in own) >= 20:
                self.thresholds[name] = best_threshold(own)

    def score(self, texts: Texts) -> np.ndarray:
        names, _ = self.languages.predict(texts)
        shift = np.array([self.thresholds.get(n, self.threshold) for n in names])
        logits = self.logits(*word_slots(texts)) - shift + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def best_threshold(rows: list[tuple[float, int, int]]) -> float:
    """The logit that separates the labels with the best F1 score, midway to the next one below.

    Rows are ``(logit, label, texts)``.
    """
    rows = sorted(rows, reverse=True)
    toxic = sum(label * n for _, label, n in rows)
    best, at, hits, above = -1.0, 0.0, 0, 0
    for k, (logit, label, n) in enumerate(rows):
        hits += label * n
        above += n
        below = rows[k + 1][0] if k + 1 < len(rows) else logit - 1
        f1 = 2 * hits / (above + toxic)
        if toxic and below < logit and f1 > best:
            best, at = f1, (logit + below) / 2
    return at


def _slots(batches: Iterator[pa.RecordBatch], languages) -> Iterator[pa.RecordBatch]:
    """Word slots of every text, and the language of those that calibrate."""
    for batch in batches:
        for texts in slices(batch.column(3)):
            slots, first = word_slots(texts)
            own = {c: batch.column(c).slice(texts.first, len(texts)) for c in ("id", "toxic", "kept")}
            kept = np.flatnonzero(own["kept"].to_numpy(zero_copy_only=False))
            names = np.full(len(texts), None, dtype=object)
            for part in slices(batch.column(3).slice(texts.first, len(texts)).take(pa.array(kept))):
                names[kept[part.first:part.first + len(part)]] = languages.value.predict(part)[0]
            low = slots.astype(np.uint16)
            yield pa.record_batch({**own, "lang": pa.array(names, pa.string()), "slots": pa.array(
                [low[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary())})


def _unpacked(slots: bytes) -> np.ndarray:
    return np.frombuffer(slots, np.uint16).reshape(-1, 3) + (np.arange(3, dtype=np.int32) << SLOT_BITS)


def _fit_block(block: pa.Table, epochs: int) -> np.ndarray:
    """What averaging needs of the model of one block.

    That is each embedding times the texts that have its slot, followed by their number, then the
    other parameters and a one.
    """
    block = block.sort_by([("id", "ascending"), ("slots", "ascending")])
    rows = [(_unpacked(s), label) for s, label in zip(block["slots"].to_pylist(), block["toxic"].to_pylist(), strict=True)]
    model = ToxicityModel()
    model.start(rows)
    model.learn(rows, epochs)
    seen = np.zeros(len(model.embedding))
    for slots, _ in rows:
        seen[np.unique(slots)] += 1
    weighed = np.column_stack([model.embedding * seen[:, None], seen])
    return np.concatenate([weighed.ravel(), *map(np.ravel, model.parameters()), [1]])


def _logits(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [_unpacked(s) for s in batch.column(2).to_pylist()]
        if texts:
            logits = model.value.logits(np.concatenate(texts), np.cumsum([0, *map(len, texts)]))
            yield pa.record_batch({"lang": batch.column(0), "toxic": batch.column(1),
                                   "step": np.rint(logits * LOGIT_STEPS).astype(np.int64)})


def train_toxicity_model(documents: DataFrame, labels: DataFrame, languages: LanguageModel) -> ToxicityModel:
    """Fit on all labelled texts, from tables ``(doc_id, text)`` and ``(doc_id, toxic)``.

    Every fourth text is kept out of training and calibrates the thresholds.
    """
    context = documents.sparkSession.sparkContext
    known = context.broadcast(languages)
    marked = rows_of(documents, stored(labels, "toxicity-labels")).select(
        F.col("doc_id").alias("id"), "toxic", (F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0).alias("kept"), "text")
    texts = stored(on_workers(marked).mapInArrow(
        lambda b: _slots(b, known), "id long, toxic int, kept boolean, lang string, slots binary"),
        "toxicity-texts", PRUNE_TEXTS)
    dealt, blocks, found = deal(texts.where("not kept").select("id", "toxic", "slots"), "id", "toxic", "slots")
    model = ToxicityModel()
    model.languages = languages
    if found == [0, 1]:
        epochs = max(FEWEST_PASSES, -(-PASSES // blocks))
        rest = model.parameters()
        n = len(model.embedding)
        total = summed(on_workers(dealt), blocks, lambda block: _fit_block(block, epochs),
                       n * (DIMENSIONS + 1) + sum(map(np.size, rest)) + 1, width=DIMENSIONS + 1)
        weighed, seen = np.split(total[:n * (DIMENSIONS + 1)].reshape(n, -1), [DIMENSIONS], axis=1)
        learned = weighed / np.maximum(seen, 1)
        model.embedding = np.where(seen > 0, learned, model.embedding).astype(np.float32)
        *filters, out, bias = (part.reshape(p.shape).astype(np.float32) for p, part in zip(
            rest, np.split(total[n * (DIMENSIONS + 1):-1] / total[-1], np.cumsum([*map(np.size, rest)])[:-1]), strict=True))
        model.filters, model.out, model.bias = filters, out, float(bias[0])
        trained = context.broadcast(model)
        steps = on_workers(texts.where("kept").select("lang", "toxic", "slots")).mapInArrow(
            lambda b: _logits(b, trained), "lang string, toxic int, step long").groupBy("lang", "toxic", "step").count()
        model.calibrate([(r["lang"], r["step"] / LOGIT_STEPS, r["toxic"], r["count"]) for r in steps.collect()])
    return model


def _scored(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column(2)):
            score = model.value.score(texts)
            yield pa.record_batch({"doc_id": batch.column(0).slice(texts.first, len(texts)),
                                   "held_out": batch.column(1).slice(texts.first, len(texts)),
                                   "score": score, "predicted": (score >= THRESHOLD).astype(np.int32)})


def score_toxicity(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   lang_col: str = "lang", label_col: str = "toxic") -> DataFrame:
    """Per document: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.3 on).

    Learns from labelled documents that are not held out; a score depends on the text alone. Null
    and empty texts are scored as texts without words. Labels other than 0 and 1 are ignored.
    Without labels of both kinds, all scores lie below 0.3. Ids must be unique and not null in
    both tables. Empty documents give an empty result. Other columns are ignored, whatever
    their names.
    """
    docs = documents.select(F.col(id_col).cast("long").alias("doc_id"), held_out(id_col).alias("held_out"),
                            F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    learnable = docs.where("not held_out")
    marks = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("int").alias("toxic"))
    texts = learnable.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    trained = train_toxicity_model(texts, marks, train_language_model(learnable, "doc_id", "text", "lang"))
    model = documents.sparkSession.sparkContext.broadcast(trained)
    return on_workers(docs.select("doc_id", "held_out", "text")).mapInArrow(
        lambda b: _scored(b, model), "doc_id long, held_out boolean, score double, predicted int")
