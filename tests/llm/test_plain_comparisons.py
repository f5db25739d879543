"""Operators on small random tables, compared with plain loops over all pairs or windows.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from quarry.llm import embedding_dedup, jaccard_join, language, piece_codec, quality, repeats, toxicity, warc
from quarry.llm.arrays import slices
from quarry.llm.components import components
from quarry.llm.jaccard_join import rarest_shared, similar_documents
from quarry.session import session_conf


def groups(nodes, links):
    """The least node that each one reaches over links."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_repeated_passages_equal_a_loop_over_all_windows(spark):
    rng, size = random.Random(1), 8
    # Passages begin and end anywhere in each other, so that neighbours on one side differ on the other.
    stock = [rng.choices("abcdefghijklmnop", k=30) for _ in range(12)]
    texts = []
    for _ in range(150):
        words = []
        for _ in range(rng.randint(0, 6)):
            part, at = rng.choice(stock), rng.randint(0, 20)
            words += part[at:at + rng.randint(1, 14)] + rng.choices("qrstuvwxyz", k=rng.randint(0, 3))
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    texts += [None, "", texts[0], texts[0], "a " * 40, "a " * 50]
    rng.shuffle(texts)

    places = {}
    for i, text in enumerate(texts):
        words = (text or "").split()
        for k in range(len(words) - size + 1):
            places.setdefault(tuple(words[k:k + size]), []).append((i, k))
    windows = sorted((i, min(found)[0] == i, k) for found in places.values() if len({i for i, _ in found}) > 1
                     for i, k in found)
    spans = []
    for i, original, k in windows:
        if spans and spans[-1][:2] == [i, original] and k < spans[-1][3]:
            spans[-1][3] = k + size
        else:
            spans.append([i, original, k, k + size])
    want = []
    for i, original, a, b in spans:
        at = [m.span() for m in re.finditer(r"\S+", texts[i])]
        want.append((i, original, at[a][0], at[b - 1][1], b - a))

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = repeats.repeated_passages(docs, passage=size, suffix=5).collect()
    assert len(want) > 100
    assert sorted((r["doc_id"], r["original"], r["start_byte"], r["end_byte"], r["n_words"]) for r in found) == sorted(want)


def test_sets_of_finished_families_are_not_shuffled_again(spark, monkeypatch):
    plans, stored = [], jaccard_join.stored

    def noted(df, name, *settings):
        if name == "links":
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return stored(df, name, *settings)

    monkeypatch.setattr(jaccard_join, "stored", noted)
    ones, others = (np.arange(k, k + 50, dtype=np.uint64).tobytes() for k in (0, 1000))
    rows = [(i, ones if i % 3 else others, 1) for i in range(30)] + [(i, ones, 2) for i in (50, 51)]
    sets = stored(spark.createDataFrame(rows, "doc_id long, shingles binary, family long"), "sets")
    links = jaccard_join.spanning_links(sets, 80, block_rows=8)
    found = {(r["node"], r["component_id"]) for r in components(links).collect()}
    assert found == {(i, 1 if i % 3 else 0) for i in range(30)} | {(50, 50), (51, 50)}
    assert len(plans) == 3 and "LeftSemi" in plans[-1]


@pytest.mark.parametrize("block_rows", [512, 7])
def test_similar_documents_equal_a_comparison_of_all_pairs(spark, block_rows):
    rng = random.Random(2)
    texts = [None, "", "one two", "One  TWO", "x " * 30, "x " * 9]
    for _ in range(12):
        base = rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(5, 90))
        for _ in range(12):
            words = list(base)
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = rng.choice("ABCDEFG")
            texts.append(" ".join(words[rng.randint(0, 3):]))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    links = [(i, j) for i, j in combinations(range(len(texts)), 2)
             if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    want = groups(range(len(texts)), links)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = similar_documents(docs, block_rows=block_rows).collect()
    assert 20 < len(set(want.values())) < len(texts)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
        i: (len(s), want[i]) for i, s in enumerate(sets)}


def test_quoting_a_common_passage_brings_no_documents_together(spark):
    rng = random.Random(5)
    passage = " ".join(f"p{k}" for k in range(60))
    texts = [passage + " " + " ".join(f"w{rng.getrandbits(40)}" for _ in range(30)) for _ in range(40)]
    texts += [texts[0] + " end", texts[0] + " other end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"] for r in rarest_shared(docs, 80).collect()} == {0, 40, 41}


def test_near_duplicate_vectors_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(15, 24))
    rows = [(i, (base[i % 15] + rng.normal(size=24) * rng.choice([0, 0.1, 0.25, 0.4])).tolist(),
             None if i % 20 == 0 else int(i % 15 % 2)) for i in range(240)]
    unit = np.array([v for _, v, _ in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = [(i, j) for i, j in combinations(range(240), 2)
             if rows[i][2] is not None and rows[i][2] == rows[j][2] and unit[i] @ unit[j] >= 0.93]
    want = groups(range(240), links)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = embedding_dedup.near_duplicate_vectors(frame, block_rows=32).collect()
    assert len(links) > 100
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == {
        i: (sum(i in link for link in links), want[i]) for i in range(240)}


def test_text_statistics_equal_a_loop(spark):
    rng = random.Random(4)
    texts = [None, "", "\n\n", "a\n a\na\r\na"] + [
        "".join(rng.choices(["a", "é", "日本", "#", "<|>", " ", "\t", "\n", "\n", "\x0b", " "], k=rng.randint(1, 80)))
        for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "aa") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    for row in quality.quality(docs).collect():
        text = texts[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))


def test_counting_grams_holds_few_of_them_at_once():
    letters = np.random.default_rng(3).integers(97, 105, (50_000, 100), dtype=np.uint8)
    texts = [row.tobytes().decode() for row in letters]
    batches = [pa.record_batch({"code": np.arange(1000), "text": texts[k:k + 1000], "weight": np.ones(1000)})
               for k in range(0, len(texts), 1000)]
    tracemalloc.start()
    counted = sum(int(b.column(1).to_numpy().sum()) for b in quality._counts(iter(batches)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counted == 50_000 * 96
    assert peak < 150 << 20


def test_language_features_equal_a_loop():
    import pyarrow as pa

    texts = ["Abcab", "", "é x", "a", None]
    [batch] = slices(pa.array(texts))
    for text, (slots, counts) in zip(texts, language.features(batch), strict=True):
        data = (text or "").lower().encode()
        grams = [data[k:k + n] for n in language.GRAMS for k in range(len(data) - n + 1)]
        assert counts.sum() == len(grams) and len(slots) == len(set(grams))


def test_filters_respond_as_in_a_loop():
    rng = np.random.default_rng(5)
    model = toxicity.ToxicityModel()
    model.embedding = rng.normal(size=model.embedding.shape).astype(np.float32)
    sizes = [3, 0, 1, 2, 7]
    slots = rng.integers(0, len(model.embedding), (sum(sizes), 3))
    first = np.cumsum([0, *sizes])
    pooled = model.pooled(slots, first)
    for k, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
        words = [model.embedding[s].sum(axis=0) for s in slots[a:b]]
        want = []
        for filters in model.filters:
            width = len(filters)
            at = [sum(words[i + j] @ filters[j] for j in range(width)) for i in range(len(words) - width + 1)]
            want.append(np.maximum(np.max(at, axis=0), 0) if at else np.zeros(toxicity.FILTERS))
        assert pooled[k] == pytest.approx(np.concatenate(want), abs=1e-4)


def test_very_long_words_encode_like_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, rng = sentencepiece.SentencePieceProcessor(model_file=path), random.Random(6)
    texts = ["".join(rng.choices(letters, k=20_000)) for letters in ("ab", "etaoinshr", "abcdefghijklmnop0123=/+")]
    rows = piece_codec.encode_documents(
        spark.createDataFrame(list(enumerate([*texts, None])), "doc_id long, text string"), path).collect()
    assert {r["doc_id"]: r["ids"] for r in rows} == {
        i: [*library.encode(t), library.eos_id()] for i, t in enumerate([*texts, ""])}
    with open(path, "rb") as file:
        codec = piece_codec.PieceCodec(file.read())
    begin = time.monotonic()
    assert codec.digest("".join(rng.choices("etaoinshr", k=1_000_000)))[0] < 1_000_000
    assert time.monotonic() - begin < 60


def test_archive_read_in_blocks_where_every_page_holds_a_marker(spark, tmp_path):
    rng = random.Random(7)
    false = warc.MARKER + "WARC-Type: response\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\n"
    html = ["".join(rng.choices([false, warc.MARKER, "\r\n\r\n", "text", "é"], k=8)) + warc.MARKER + str(i)
            for i in range(300)]
    pages = spark.createDataFrame([(i, "http://a", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    with session_conf(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        rows = {r["page_id"]: r for r in warc.archive_pages(pages, str(tmp_path / "warc")).collect()}
    assert {i: (r["payload_bytes"], r["payload_digest"]) for i, r in rows.items()} == {
        i: (len(h.encode()), hashlib.sha256(h.encode()).hexdigest()) for i, h in enumerate(html)}
