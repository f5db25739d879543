"""Exact encoding and decoding with a SentencePiece BPE vocabulary, by backtracking.

Merging starts from characters and always joins the neighbours whose joint piece scores best. The
result can be found from left to right: take the longest piece that matches, as long as it can
follow the piece before it, that is, as long as merging the two pieces' joint text again gives
just these two. Where no piece fits, step back, try the next shorter piece, and note the
position in a bit field, so that no position is explored twice. An Aho-Corasick automaton
finds all pieces in a word in one pass. Characters outside the vocabulary become byte pieces.

No piece holds a space mark after another character, so a text is encoded word by word, each word
with the marks before it, and words that a task has met before are looked up.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import on_workers

MARK = "▁"
CACHED_WORDS = 500_000
#: A word ends before a mark that follows another character.
_WORD_START = re.compile(f"(?<=[^{MARK}])(?={MARK})")


class PieceCodec:
    """Encodes and decodes texts with the pieces and scores of one model."""

    def __init__(self, model: bytes):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = [source.id_to_piece(i) for i in range(source.vocab_size())]
        plain = [i for i in range(len(self.pieces))
                 if not (source.is_control(i) or source.is_unknown(i) or source.is_byte(i) or source.is_unused(i))]
        self.ids = {self.pieces[i]: i for i in plain}
        self.scores = {self.pieces[i]: source.get_score(i) for i in plain}
        self.bytes = [source.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.byte_of = {i: b for b, i in enumerate(self.bytes)}
        self.silent = {i for i in range(len(self.pieces)) if source.is_control(i)}
        self.end_id = source.eos_id()
        self.finder = ahocorasick.Automaton()
        #: For every piece, the length of the longest shorter piece that it starts with.
        self.shorter: dict[str, int] = {}
        self.bigrams: set[str] = set()
        for piece in self.ids:
            self.finder.add_word(piece, len(piece))
            self.bigrams.update(map("".join, zip(piece, piece[1:], strict=False)))
            best = 0
            for n in range(1, len(piece) + 1):
                if piece[:n] in self.ids:
                    self.shorter[piece[:n]] = best
                    best = n
        self.finder.make_automaton()
        self.adjacent: dict[tuple[str, str], bool] = {}
        #: Of every word met: its ids in decimal, and its decoded text.
        self.id_texts: dict[str, str] = {}
        self.plain_texts: dict[str, str] = {}
        self.texts = [p.replace(MARK, " ") for p in self.pieces]

    def merge(self, symbols: list[str]) -> list[str]:
        """Join the best-scoring neighbours, the leftmost of equals, until none form a piece."""
        while True:
            best, at = None, -1
            for i in range(len(symbols) - 1):
                score = self.scores.get(symbols[i] + symbols[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if at < 0:
                return symbols
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]

    def fits(self, left: str, right: str) -> bool:
        """Whether merging the joint text of two pieces gives the two pieces again."""
        known = self.adjacent.get((left, right))
        if known is None:
            if len(self.adjacent) > CACHED_WORDS:
                self.adjacent.clear()
            known = self.adjacent[left, right] = self.merge(list(left + right)) == [left, right]
        return known

    def split(self, word: str) -> list[str]:
        """The pieces of a word; characters outside the vocabulary stand alone."""
        if word in self.ids and self.merge(list(word)) == [word]:
            return [word]
        longest = self.matches(word)
        failed = bytearray(len(word) // 8 + 1)      # one bit for each position
        found, at, length = [], 0, longest[0]
        last, known = "", self.adjacent.get
        while at < len(word):
            while length:
                piece, to = word[at:at + length], at + length
                if not failed[to >> 3] >> (to & 7) & 1 and (
                        not last or known((last, piece)) or self.fits(last, piece)):
                    break
                length = self.shorter[piece]
            if length:
                found.append(piece)
                last = piece
                at += length
                length = longest[at]
            elif word[at] not in self.ids:
                last = word[at]     # no piece starts here, so nothing merges across either
                found.append(last)
                at += 1
                length = longest[at]
            elif found:
                failed[at >> 3] |= 1 << (at & 7)
                piece = found.pop()
                last = found[-1] if found else ""
                at -= len(piece)
                length = self.shorter.get(piece, 0)
            else:
                return self.merge(list(word))
        return found

    def matches(self, word: str) -> list[int]:
        """For every position, and the word's end, the length of the longest piece that begins there."""
        longest = [0] * (len(word) + 1)
        for end, length in self.finder.iter(word):      # in order of their ends: longer ones come later
            longest[end + 1 - length] = length
        return longest

    def word_ids(self, word: str) -> list[int]:
        ids = []
        for piece in self.split(word):
            known = self.ids.get(piece)
            ids += [known] if known is not None else [self.bytes[b] for b in piece.encode()]
        return ids

    def split_words(self, text: str) -> list[str]:
        """The text's words with their marks; the text itself is taken to follow a space."""
        if not text:
            return []
        if "  " in text or MARK in text or text[0] == " " or text[-1] == " ":
            return _WORD_START.split(MARK + text.replace(" ", MARK))
        return [MARK + w for w in text.split(" ")]

    def encode(self, text: str) -> list[int]:
        """Ids of the whole text, without begin and end ids."""
        return [i for word in self.split_words(text) for i in self.word_ids(word)]

    def decode(self, ids: list[int], first: bool = True) -> str:
        """The text of ids: marks become spaces, bytes are joined, control ids are silent.

        ``first`` drops the space that encoding puts before a text.
        """
        if self.byte_of.keys().isdisjoint(ids) and self.silent.isdisjoint(ids):
            text = "".join([self.texts[i] for i in ids])
        else:
            raw = b"".join([bytes((self.byte_of[i],)) if i in self.byte_of else
                            b"" if i in self.silent else self.texts[i].encode() for i in ids])
            text = raw.decode("utf-8", "replace")
        return text[1:] if first and text[:1] == " " else text

    def parts(self, word: str) -> list[str]:
        """Cut a word wherever no piece holds the two characters side by side, as before most marks."""
        if word[1:].isalpha():
            return [word]
        cuts = [i + 1 for i in range(len(word) - 1) if word[i:i + 2] not in self.bigrams]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)], strict=True)]

    def learn(self, word: str) -> None:
        parts = self.parts(word)
        for part in parts:
            if part not in self.id_texts:
                ids = self.word_ids(part)
                self.id_texts[part] = " ".join(map(str, ids))
                self.plain_texts[part] = self.decode(ids, first=False)
        if len(parts) > 1:
            self.id_texts[word] = " ".join([self.id_texts[p] for p in parts])
            self.plain_texts[word] = "".join([self.plain_texts[p] for p in parts])

    def digest(self, text: str) -> tuple[int, str, str]:
        """Number of ids with the end id, and SHA-256 of the ids in decimal and of the decoded text."""
        words = self.split_words(text)
        if len(self.id_texts) > CACHED_WORDS:
            self.id_texts.clear()
            self.plain_texts.clear()
        for word in set(words).difference(self.id_texts):
            self.learn(word)
        ids = " ".join([*map(self.id_texts.__getitem__, words), str(self.end_id)])
        decoded = "".join(map(self.plain_texts.__getitem__, words)).removeprefix(" ")
        return (ids.count(" ") + 1, hashlib.sha256(ids.encode()).hexdigest(),
                hashlib.sha256(decoded.encode()).hexdigest())


_codecs: dict[int, PieceCodec] = {}


def _digests(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    source = model.value
    codec = _codecs.get(hash(source)) or _codecs.setdefault(hash(source), PieceCodec(source))
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            part = batch.slice(at, 512)
            found = [codec.digest(t or "") for t in part.column(1).to_pylist()]
            tokens, ids, decoded = zip(*found, strict=True)
            yield pa.record_batch({"doc_id": part.column(0), "n_tokens": pa.array(tokens, pa.int64()),
                                   "ids_sha256": ids, "decoded_sha256": decoded})


def encode_documents(documents: DataFrame, model_path: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Per document: its ids, as ``doc_id`` and ``ids array<int>``, ending with the end id.

    ``model_path`` names a model file on the driver; it is sent to the tasks. Null and empty
    texts give the end id alone.
    """
    docs, model, id_type = _prepared(documents, model_path, id_col, text_col)

    def encoded(batches):
        codec = PieceCodec(model.value)
        for batch in batches:
            ids = [[*codec.encode(t or ""), codec.end_id] for t in batch.column(1).to_pylist()]
            yield pa.record_batch({"doc_id": batch.column(0), "ids": pa.array(ids, pa.list_(pa.int32()))})

    return docs.mapInArrow(encoded, f"doc_id {id_type}, ids array<int>")


def encoding_digests(documents: DataFrame, model_path: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Encode and decode every text; per document ``n_tokens`` and digests of ids and decoded text.

    ``ids_sha256`` is taken over the decimal ids joined by single spaces, the end id included.
    Null texts count as empty. Repeated rows stay repeated, and an empty table gives an empty
    result. Other columns are ignored, whatever their names.
    """
    docs, model, id_type = _prepared(documents, model_path, id_col, text_col)
    return docs.mapInArrow(lambda b: _digests(b, model),
                           f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _prepared(documents, model_path, id_col, text_col):
    with open(model_path, "rb") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())
    docs = on_workers(documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")))
    return docs, model, docs.schema["doc_id"].dataType.simpleString()
