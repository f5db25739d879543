"""Byte-pair merging of many words at once, on ragged numpy arrays.

All words of a batch lie in one flat array of symbol ids. In each round every word merges all
occurrences of its lowest-ranked pair; words without a mergeable pair leave the array. Since a pair
that holds a merged symbol always ranks after the merge that made the symbol, this gives what
merging one pair at a time gives. Only pairs beside a merge are looked up again.

A very long word would need many rounds over all its symbols. Long words therefore take one rank
after the other, lowest first, and touch only the places where it occurs.
"""

from __future__ import annotations

import heapq
import json

import numpy as np

_NONE = np.iinfo(np.int64).max
#: Words of more bytes than this are merged rank by rank.
LONG_WORD = 500


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, take the
    code points from 256 on.
    """
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = iter(range(256, 512))
    return [chr(b) if b in kept else chr(next(moved)) for b in range(256)]


class MergeTable:
    """The merges and symbols of a byte-level BPE tokenizer file in JSON."""

    def __init__(self, text: str):
        spec = json.loads(text)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        end = spec["model"].get("end_of_word_suffix") or ""
        symbols = byte_symbols()
        self.inner = np.array([vocab[c] for c in symbols], dtype=np.int64)
        self.last = np.array([vocab[c + end] for c in symbols], dtype=np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], dtype=np.int64)
        made = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order, made[order]
        # Which merge joins two bytes, within a word and at its end.
        self.byte_pairs = np.stack([self.places((self.inner[:, None] << 32 | end).ravel())
                                    for end in (self.inner, self.last)])

    def places(self, pairs: np.ndarray) -> np.ndarray:
        """Where the table holds each pair of symbols; -1 for pairs that never merge."""
        at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        return np.where(self.keys[at] == pairs, at, -1)

    def rank(self, places: np.ndarray) -> np.ndarray:
        return np.where(places >= 0, self.ranks[places], _NONE)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Symbol ids of all words, one after the other, and where each word's begin (one extra)."""
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        own = np.repeat(np.arange(len(words)), sizes)
        if not len(data):
            return np.empty(0, np.int64), np.zeros(len(words) + 1, np.int64)
        last = np.append(own[1:] != own[:-1], True)
        ids = np.where(last, self.last[data], self.inner[data])
        at = np.full(len(ids), -1)
        at[:-1] = self.byte_pairs[last[1:].astype(np.int8), data[:-1].astype(np.int64) << 8 | data[1:]]
        at[last] = -1
        long = (sizes > LONG_WORD)[own]
        parts = [self._by_round(ids[~long], own[~long], at[~long])]
        if long.any():
            parts.append(self._by_rank(ids[long], own[long], at[long]))
        ids, own = (np.concatenate(column) for column in zip(*parts, strict=True))
        order = np.argsort(own, kind="stable")
        return ids[order], np.searchsorted(own[order], np.arange(len(words) + 1))

    def _by_round(self, ids: np.ndarray, own: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word's lowest-ranked pair, in all words at once, until none is left."""
        rank, done_ids, done_own = self.rank(at), [ids[:0]], [own[:0]]
        while len(ids):
            first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
            least = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(ids)))
            open_ = least != _NONE
            done_ids.append(ids[~open_])
            done_own.append(own[~open_])
            hit = (rank == least) & open_
            touching = np.flatnonzero(hit[1:] & hit[:-1]) + 1
            for i in touching.tolist():   # a run such as "aaa": merge from the left, without overlap
                if hit[i - 1]:
                    hit[i] = False
            ids = np.where(hit, self.made[at], ids)
            stay = open_
            stay[1:] &= ~hit[:-1]
            ids, own, at, rank, beside = ids[stay], own[stay], at[stay], rank[stay], hit[stay]
            beside[:-1] |= beside[1:]
            new = np.flatnonzero(beside)
            after = np.minimum(new + 1, len(ids) - 1)
            at[new] = np.where((own[new] == own[after]) & (after > new), self.places(ids[new] << 32 | ids[after]), -1)
            rank[new] = self.rank(at[new])
        return np.concatenate(done_ids), np.concatenate(done_own)

    def _by_rank(self, ids: np.ndarray, own: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge one pair after the other, lowest rank first, in all words at once."""
        n = len(ids)                      # also stands for "no neighbour"
        last = np.append(own[1:] != own[:-1], True)
        after = np.append(np.where(last, n, np.arange(1, n + 1)), n)
        before = np.append(np.where(np.roll(last, 1), n, np.arange(-1, n - 1)), n)
        ids, at, alive = np.append(ids, -1), np.append(at, -1), np.ones(n, dtype=bool)
        waiting: dict[int, list[np.ndarray]] = {}
        ranks: list[int] = []

        def wait(places: np.ndarray) -> None:
            rank = self.rank(at[places])
            order = np.argsort(rank, kind="stable")
            order = order[:np.searchsorted(rank[order], _NONE)]
            rank, places = rank[order], places[order]
            starts = np.flatnonzero(np.diff(rank, prepend=-1))
            for r, a, b in zip(rank[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(rank)], strict=False):
                if r not in waiting:
                    waiting[r] = []
                    heapq.heappush(ranks, r)
                waiting[r].append(places[a:b])

        wait(np.arange(n))
        while ranks:
            rank = heapq.heappop(ranks)
            left = np.unique(np.concatenate(waiting.pop(rank)))
            left = left[self.rank(at[left]) == rank]
            if not len(left):
                continue
            # In a run such as "aaa", every second pair overlaps the one before it.
            begins = np.append(True, after[left[:-1]] != left[1:])
            index = np.arange(len(left))
            left = left[(index - np.maximum.accumulate(np.where(begins, index, 0))) % 2 == 0]
            right = after[left]
            ids[left] = self.made[at[left]]
            alive[right], at[right] = False, -1
            after[left] = after[right]
            before[after[left]] = left
            changed = np.unique(np.concatenate([left, before[left]]))
            changed = changed[changed < n]
            at[changed] = self.places(ids[changed] << 32 | ids[after[changed]])
            wait(changed)
        return ids[:n][alive], own[alive]
