"""Token counts of whole texts under a lower-casing BPE vocabulary with word ends.

A text is cut at white space. A word's count depends on the word alone, so each batch merges
only words that its task has not met yet, all of them together (see ``merges``), and a text's
count is the sum over its words.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.merges import MergeTable
from quarry.llm.storage import on_workers

#: How these vocabularies cut a normalised text before merging.
PRETOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
WHITE_SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")
#: Python's split() also cuts at these, which are not white space to the tokenizer.
_SEPARATORS = re.compile("[\x1c-\x1f]")
CACHED_WORDS = 500_000


def lower(text: str) -> str:
    """Lower-case character by character, so that a final sigma is no special case."""
    return text.lower() if "Σ" not in text else "".join(map(str.lower, text))


class TokenCounter:
    """Counts the tokens of texts; keeps the counts of the words it has met."""

    def __init__(self, tokenizer_json: str):
        self.table = MergeTable(tokenizer_json)
        self.known: dict[str, int] = {}
        self.special = re.compile("|".join(map(re.escape, self.table.special))) if self.table.special else None

    def words(self, text: str) -> list[str]:
        if _SEPARATORS.search(text):
            return [w for w in WHITE_SPACE.split(text) if w]
        return text.split()

    def learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known.clear()
            new = list(words)
        pieces, own = [], []
        for k, word in enumerate(new):
            plain = word if word.isascii() else unicodedata.normalize("NFC", word)
            found = PRETOKEN.findall(lower(plain))
            pieces += found
            own += [k] * len(found)
        _, first = self.table.encode([p.encode() for p in pieces])
        counts = np.bincount(np.array(own, dtype=np.int64), weights=np.diff(first), minlength=len(new))
        self.known.update(zip(new, counts.astype(np.int64).tolist(), strict=True))

    def count(self, texts: list[str]) -> list[int]:
        extra = [0] * len(texts)
        if self.special:
            for k, text in enumerate(texts):
                if "<|" in text:
                    texts[k], extra[k] = self.special.subn(" ", text)
        split = [self.words(t) for t in texts]
        self.learn(set().union(*split))
        return [sum(map(self.known.__getitem__, words)) + n for words, n in zip(split, extra, strict=True)]


_counters: dict[int, TokenCounter] = {}


def _counted(batches: Iterator[pa.RecordBatch], tokenizer, limit: int) -> Iterator[pa.RecordBatch]:
    source = tokenizer.value
    counter = _counters.get(hash(source)) or _counters.setdefault(hash(source), TokenCounter(source))
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            texts = [t or "" for t in part.column(1).to_pylist()]
            tokens = np.array(counter.count(list(texts)), dtype=np.int64)
            yield pa.record_batch({
                "doc_id": part.column(0), "n_bytes": pa.array([len(t.encode()) for t in texts], pa.int64()),
                "n_tokens": tokens, "over_limit": tokens > limit})


def count_tokens(documents: DataFrame, tokenizer_path: str, limit: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    ``tokenizer_path`` names a tokenizer file in JSON on the driver; it is sent to the tasks.
    Counts are those of encoding the whole text without begin, end or padding tokens; the
    strings of special tokens count as one token each. Null texts count as empty: 0 bytes and
    tokens. Repeated rows stay repeated, and an empty table gives an empty result. Other
    columns are ignored, whatever their names.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = documents.sparkSession.sparkContext.broadcast(file.read())
    docs = on_workers(documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(lambda b: _counted(b, tokenizer, limit),
                           f"doc_id {id_type}, n_bytes long, n_tokens long, over_limit boolean")
