"""Collocations against a plain count of all phrases. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from quarry.llm.phrases import collocations

UPPER = {i: i + 32 for i in range(65, 91)}


def plain(rows, least: int, longest: int, top: int):
    """Every phrase counted in a dictionary, then scored with whole numbers."""
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\v\f\r]", (text or "").translate(UPPER)):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            for k in range(1, longest + 1):
                counts[lang].update(" ".join(words[i:i + k]) for i in range(len(words) - k + 1))
    result = []
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if a >= least and " " in p}
        inside = {q for p, a in phrases.items() for i in range(p.count(" ") + 1) for j in range(i + 2, p.count(" ") + 2)
                  if (q := " ".join(p.split(" ")[i:j])) != p and a >= count[q]}
        scored = []
        for p in phrases.keys() - inside:
            w = p.split(" ")
            parts = [(count[" ".join(w[:k])], count[" ".join(w[k:])]) for k in range(1, len(w))]
            score, _, left, right = min((1000 * phrases[p] * sizes[lang] // (a * b), k, a, b)
                                        for k, (a, b) in enumerate(parts))
            scored.append((-score, -phrases[p], p.encode(), left, right))
        result += [(lang, rank, p.decode(), -a, left, right, sizes[lang], -score)
                   for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


def texts(seed: int):
    rng = random.Random(seed)
    vocabulary = ["a", "B", "c", "dd", "é", "日本", "x-y", " ", "'", "E\x00"]
    gaps = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", " ; ", "\r\n"]
    rows = [("".join(w for _ in range(rng.randrange(60)) for w in (rng.choice(vocabulary), rng.choice(gaps))),
             rng.choice(["en", "de", None])) for _ in range(120)]
    return rows + [(None, "en"), ("", None), (" .,\n", "fr"), ("new york new york new york", "en"),
                   *[("one two three four five six", "en")] * 9]


@pytest.mark.parametrize("shards,bits", [(3, 20), (1, 20), (4, 5)])
def test_phrases_equal_a_plain_count(spark, shards, bits):
    """Also with a table of 32 bits, which soon says yes to every phrase."""
    rows = texts(shards)
    docs = spark.createDataFrame([(t, lang, 1, "x") for t, lang in rows],
                                 "text string, lang string, n int, phrase string")
    found = collocations(docs.repartition(5), least=6, longest=4, top=40, shards=shards, most_bits=bits)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == plain(rows, 6, 4, 40)


def test_no_documents_and_no_frequent_phrase(spark):
    docs = spark.createDataFrame([("a b", "en")], "text string, lang string")
    assert collocations(docs, shards=2).collect() == []
    assert collocations(docs.limit(0), shards=2).collect() == []


def test_a_text_of_several_slices(spark):
    """Phrases that cross the borders of slices count, too."""
    text = "one two three " * 60_000
    found = collocations(spark.createDataFrame([(text, "en")], "text string, lang string"), longest=3, shards=1)
    assert {r["phrase"]: r["a"] for r in found.collect()} == {
        "one two three": 60_000, "two three one": 59_999, "three one two": 59_999}
