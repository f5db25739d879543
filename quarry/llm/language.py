"""Language identification: sparse logistic regression on TF-IDF weights of character n-grams.

All labelled texts are learned from: they are dealt into blocks, a model is trained on each, and
the models are averaged. The follow-the-regularised-leader updates with an elastic net leave most
weights at exactly zero. A temperature, fitted on texts kept out of training, makes the
probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrays import LOWER, Texts, mix, slices
from quarry.llm.blocks import deal, summed
from quarry.llm.storage import on_workers
from quarry.llm.workers import releasing

UNKNOWN = "und"
GRAMS = (1, 2, 3)
SLOT_BITS = 15
#: Passes over the texts if they fit into one block; more blocks need fewer.
PASSES = 4
_ASCII_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])


def held_out(id_col: str) -> Column:
    """A quarter of all rows, chosen by id, that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def features(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text: the slots of its n-grams of lower-cased bytes, and how often each occurs."""
    data = LOWER[texts.data].astype(np.uint64)
    grams, code = [], np.zeros(len(data), dtype=np.uint64)
    for n in GRAMS:
        m = max(0, len(data) - n + 1)
        code = code[:m] << np.uint64(8) | data[n - 1:n - 1 + m]
        grams.append((mix(code + np.uint64(n << 56)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64))
    for a, b in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist(), strict=True):
        counts = np.bincount(np.concatenate([g[a:max(a, b - n + 1)] for n, g in zip(GRAMS, grams, strict=True)]),
                             minlength=1 << SLOT_BITS)
        slots = np.flatnonzero(counts)
        yield slots, counts[slots]


def has_letter(texts: Texts) -> np.ndarray:
    found = np.diff(np.concatenate([[0], np.cumsum(_ASCII_LETTER[texts.data])])[texts.offsets]) > 0
    for k in np.flatnonzero(~found).tolist():
        text = texts.data[texts.offsets[k]:texts.offsets[k + 1]].tobytes().decode("utf-8", "replace")
        found[k] = any(map(str.isalpha, text))
    return found


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray      # slots x languages
    temperature: float = 1.0

    def vector(self, slots: np.ndarray, counts: np.ndarray) -> np.ndarray:
        x = (1 + np.log(counts)) * self.idf[slots]
        return x / max(1e-12, float(np.sqrt(x @ x)))

    def probabilities(self, slots: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return softmax(self.vector(slots, counts) @ self.weights[slots] / self.temperature)

    def predict(self, texts: Texts) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text with its probability; no letter, no language."""
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if self.languages:
            for k, (found, (slots, counts)) in enumerate(zip(has_letter(texts).tolist(), features(texts), strict=True)):
                if found:
                    p = self.probabilities(slots, counts)
                    names[k], scores[k] = self.languages[int(p.argmax())], p.max()
        return names, scores


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def rarity(texts: float, seen: np.ndarray) -> np.ndarray:
    """The weight of each slot, given how many of the texts have it."""
    return np.log((1 + texts) / (1 + seen)) + 1


def fit(rows: list[tuple[str, np.ndarray, np.ndarray]], languages: list[str], seen: np.ndarray, epochs: int = PASSES,
        alpha: float = 0.5, beta: float = 1.0, lasso: float = 0.02, ridge: float = 0.1) -> LanguageModel:
    """Train on ``(language, slots, counts)``; every fifth row only serves to fit the temperature."""
    shape = (1 << SLOT_BITS, len(languages))
    model = LanguageModel(languages, rarity(len(rows), seen), np.zeros(shape))
    if len(languages) < 2:
        return model
    rng = np.random.default_rng(0)
    order = rng.permutation(len(rows))
    kept, train = order[::5], np.delete(order, np.s_[::5])
    data = [(languages.index(name), slots, model.vector(slots, counts)) for name, slots, counts in rows]
    lean, squares = np.zeros(shape), np.zeros(shape)

    def weights(slots):
        z, n = lean[slots], squares[slots]
        return np.where(np.abs(z) <= lasso, 0, (np.sign(z) * lasso - z) / ((beta + np.sqrt(n)) / alpha + ridge))

    for _ in range(epochs):
        for k in rng.permutation(train).tolist():
            label, slots, x = data[k]
            w = weights(slots)
            error = softmax(x @ w)
            error[label] -= 1
            gradient = x[:, None] * error
            n = squares[slots]
            grown = n + gradient * gradient
            lean[slots] += gradient - (np.sqrt(grown) - np.sqrt(n)) / alpha * w
            squares[slots] = grown
    model.weights = weights(np.arange(shape[0]))
    outputs = [(label, x @ model.weights[slots]) for label, slots, x in (data[k] for k in kept.tolist())]
    model.temperature = min(np.geomspace(0.02, 5, 60), key=lambda t: -sum(
        np.log(softmax(out / t)[label] + 1e-12) for label, out in outputs))
    return model


def _fit_block(block: pa.Table, languages: list[str], epochs: int) -> np.ndarray:
    """What averaging needs of the model of one block: weights, texts per slot, texts, temperature and a one."""
    rows, seen = [], np.zeros(1 << SLOT_BITS)
    block = block.sort_by([("id", "ascending"), ("text", "ascending")]).combine_chunks()
    names = block["lang"].to_pylist()
    for batch in block.to_batches():
        for texts in slices(batch.column("text")):
            for slots, counts in features(texts):
                rows.append((names[len(rows)], slots.astype(np.int32), counts.astype(np.int32)))
                seen[slots] += 1
    model = fit(rows, languages, seen, epochs)
    return np.concatenate([(model.weights * model.idf[:, None]).ravel(), seen, [len(rows), np.log(model.temperature), 1]])


def train_language_model(labelled: DataFrame, id_col: str, text_col: str, lang_col: str) -> LanguageModel:
    """Fit a model on all texts whose language is known."""
    rows = labelled.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0)).select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    dealt, blocks, languages = deal(rows, "id", "lang", "text")
    if not languages:
        return LanguageModel([], np.ones(0), np.ones((0, 0)))
    slots, epochs = 1 << SLOT_BITS, -(-PASSES // blocks)
    total = summed(on_workers(dealt), blocks, lambda block: _fit_block(block, languages, epochs),
                   slots * (len(languages) + 1) + 3)
    weights, seen, (texts, heat, models) = np.split(total, [slots * len(languages), slots * (len(languages) + 1)])
    # Each block weighs slots by its own texts; the average weighs them by all.
    idf = rarity(texts, seen)
    return LanguageModel(languages, idf, weights.reshape(slots, -1) / models / idf[:, None], float(np.exp(heat / models)))


@releasing
def _predicted(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column(2)):
            names, scores = model.value.predict(texts)
            yield pa.record_batch({"doc_id": batch.column(0).slice(texts.first, len(texts)),
                                   "held_out": batch.column(1).slice(texts.first, len(texts)),
                                   "lang_pred": names, "score": scores})


def identify_languages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> DataFrame:
    """Per document: ``doc_id``, ``held_out``, ``lang_pred`` and ``score``, its probability.

    Learns from the texts and known languages of the documents that are not held out; the
    language column plays no part in predictions. A text that is null or has no letter gets
    ``und`` with score 0, and so does every text if no language is known. Repeated rows stay
    repeated, and an empty table gives an empty result. Other columns are ignored, whatever
    their names.
    """
    docs = documents.select(F.col(id_col).alias("doc_id"), held_out(id_col).alias("held_out"),
                            F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    trained = train_language_model(docs.where("not held_out"), "doc_id", "text", "lang")
    model = documents.sparkSession.sparkContext.broadcast(trained)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return on_workers(docs.select("doc_id", "held_out", "text")).mapInArrow(
        lambda b: _predicted(b, model), f"doc_id {id_type}, held_out boolean, lang_pred string, score double")
