"""Token ids of whole texts under a byte-level BPE vocabulary, for many texts at once.

Texts are cut into words by the kinds of neighbouring characters, on numpy arrays, with the same
result as the vocabulary's pattern (``PRETOKEN``). A word's ids depend on the word alone, so each
different word is merged once and its ids are copied to all its places.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from quarry.llm.merges import MergeTable

_SPACE = "\t-\r \x85\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: How byte-level vocabularies cut a text before merging.
PRETOKEN = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+"
                         rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
LETTER, NUMBER, OTHER, BREAK, SPACE = range(5)
#: So many different words are merged at once.
MERGED_WORDS = 20_000


@cache
def kinds() -> np.ndarray:
    """The kind of every code point. A break is any white space but the plain space."""
    points = np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    found = np.full(len(points), OTHER, dtype=np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (BREAK, f"[{_SPACE}]+")):
        for match in regex.finditer(pattern, points):
            found[match.start():match.end()] = kind
    found[ord(" ")] = SPACE
    return found


def word_starts(data: bytes, bounds: np.ndarray) -> np.ndarray:
    """The bytes at which words begin. ``bounds``, with 0 and the end, are bytes that no word reaches across."""
    points = np.frombuffer(data.decode().encode("utf-32-le"), dtype="<u4")
    lead = np.flatnonzero(np.frombuffer(data, dtype=np.int8) >= -64)
    first = np.zeros(len(points) + 1, dtype=bool)
    first[np.searchsorted(lead, bounds)] = True
    kind = kinds()[points]
    white = kind >= BREAK
    start = first.copy()
    # Of several white characters before a word, the last stands apart; a plain space belongs to the word.
    start[:-1] |= white & ~first[1:] & ~np.append(white[1:], True)
    start[1:-1] |= np.where(white[1:], ~white[:-1], (kind[1:] != kind[:-1]) & (kind[:-1] != SPACE))
    # Endings such as 's and 'll are words of their own where the apostrophe begins one.
    at = np.flatnonzero(points == ord("'"))
    at = at[(first[at] | (kind[at - 1] != OTHER) & (kind[at - 1] != SPACE)) & ~first[at + 1]]
    one, two = points[at + 1], np.where(first[at + 2 - first[at + 1]], 0, points[np.minimum(at + 2, len(points) - 1)])
    for ending in ("s", "t", "m", "d", "re", "ve", "ll"):
        hit = at[(one == ord(ending[0])) & ((len(ending) == 1) | (two == ord(ending[-1])))]
        start[hit + 1] = False
        start[hit + 1 + len(ending)] = True
    return lead[start[:-1]]


class ByteTokenizer:
    """Cuts texts into words and gives the ids of words as packed 32-bit integers."""

    def __init__(self, tokenizer_json: str):
        self.table = MergeTable(tokenizer_json)
        self.special = re.compile("|".join(map(re.escape, self.table.special)).encode())

    def cut(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The words of all texts, one after the other, and where each text's begin (one extra). Null is empty."""
        texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = texts.buffers()[2].slice(ends[0], ends[-1] - ends[0]).to_pybytes() if ends[-1] > ends[0] else b""
        ends = ends - ends[0]
        spans = [m.span() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)
                 for m in self.special.finditer(data, a, b)] if self.table.special and b"<|" in data else []
        begin, end = np.array(spans, dtype=np.int64).reshape(-1, 2).T
        starts = word_starts(data, np.concatenate([ends, begin, end]))
        starts = starts[np.searchsorted(begin, starts) == np.searchsorted(end, starts, "right")]
        offsets = pa.py_buffer(np.append(starts, len(data)))
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, offsets, pa.py_buffer(data)])
        return words.dictionary_encode(), np.searchsorted(starts, ends)

    def encode(self, words: pa.Array) -> pa.Array:
        """The ids of each word."""
        found = [pa.array([], pa.large_binary())]
        for at in range(0, len(words), MERGED_WORDS):
            ids, first = self.table.encode(words.slice(at, MERGED_WORDS).to_pylist())
            found.append(pa.Array.from_buffers(pa.large_binary(), len(first) - 1, [
                None, pa.py_buffer(4 * first.astype(np.int64)), pa.py_buffer(ids.astype("<u4"))]))
        special = pa.array([i.to_bytes(4, "little") for i in self.table.special.values()], pa.large_binary())
        names = pa.array([s.encode() for s in self.table.special], pa.large_binary())
        return pc.coalesce(special.take(pc.index_in(words, names)), pa.concat_arrays(found))
