"""Every operator on small tables with odd rows, against plain versions or the tokenizer libraries.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from quarry.llm import (
    byte_tokens,
    embedding_dedup,
    jaccard_join,
    language,
    merges,
    packing,
    piece_codec,
    quality,
    repeats,
    token_counts,
    toxicity,
    warc,
    workers,
)
from quarry.llm.arrays import slices
from quarry.llm.blocks import deal, summed
from quarry.llm.components import components
from quarry.llm.jaccard_join import similar_documents
from quarry.llm.storage import stored

DOCS = "doc_id long, text string, lang string, source string, n_chars long, code int, key string, family long"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=4)) for _ in range(n)]


def corpus(spark):
    """Copies, near copies, a shared passage, empty and null texts, and columns with clashing names."""
    base, other = words(1, 200), words(2, 300)
    shared = words(3, 60)
    near = [*base[:100], "changed", *base[101:]]
    texts = [" ".join(base), " ".join(near), " ".join(base).upper(), " ".join(base), None, "", " \n\t ", "one two",
             "ONE  two", "one two three", " ".join([*other, *shared]), " ".join([*shared, *words(4, 300)]),
             "é ß 日本 \U0001f600 <|endoftext|> x", "a" * 5000, "same " * 400]
    return texts, spark.createDataFrame(
        [(i, t, None if i % 5 == 0 else "en", "s", None, 1, "k", 2) for i, t in enumerate(texts)], DOCS)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_components_of_a_chain_a_star_and_odd_edges(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    rows = [*chain, (100, 101), (102, 100), (103, 100), (100, 101), (7, 7), (None, 5), (9, None)]
    found = dict(components(spark.createDataFrame(rows, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(1, 41), 1), **dict.fromkeys(range(100, 104), 100)}


def test_similar_documents(spark):
    texts, docs = corpus(spark)
    rows = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(docs).collect()}
    assert [rows[i][1] for i in range(len(texts))] == [0, 0, 0, 0, 4, 5, 6, 7, 7, 9, 10, 11, 12, 13, 14]
    assert [rows[i][0] for i in (0, 4, 5, 6, 7, 14)] == [196, 0, 0, 0, 1, 1]


def test_large_group_of_near_copies_stays_connected(spark):
    base = words(5, 120)
    rows = [(i, " ".join([*base[:i], "edit", *base[i + 1:]])) for i in range(100)]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in found} == {0}


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(6, 16))
    vectors = [*base.tolist(), (base[0] * 2).tolist(), (base[0] + 0.01).tolist(), base[1].tolist(), None, [0.0] * 16,
               [float("nan")] * 16, [None] * 16, [], [1.0, 0.0]]
    labels = [1] * len(vectors)
    labels[8] = None
    rows = [(i, v, label, "x") for i, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, code string")
    for block_rows in (4096, 2):      # one tile, and many
        found = {r["vec_id"]: r for r in embedding_dedup.near_duplicate_vectors(frame, block_rows=block_rows).collect()}
        assert [found[i]["n_links"] for i in range(len(rows))] == [2, 0, 0, 0, 0, 0, 2, 2] + [0] * 7
        assert [found[i]["component_id"] for i in (0, 6, 7, 8)] == [0, 0, 0, 8]
        assert not found[6]["kept"] and found[9]["kept"]


def test_token_counts_equal_the_library(spark):
    texts, docs = corpus(spark)
    library = tokenizers.Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    rows = {r["doc_id"]: r for r in token_counts.count_tokens(docs, tokenizer("word_bpe_49k.json")).collect()}
    for i, text in enumerate(texts):
        want = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (rows[i]["n_tokens"], rows[i]["n_bytes"]) == (want, len((text or "").encode()))


def test_piece_encoding_equals_the_library(spark):
    texts, docs = corpus(spark)
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    rows = {r["doc_id"]: r for r in piece_codec.encoding_digests(docs, tokenizer("piece_bpe_32k.model")).collect()}
    for i, text in enumerate(texts):
        ids = [*library.encode(text or ""), library.eos_id()]
        assert rows[i]["n_tokens"] == len(ids)
        assert rows[i]["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert rows[i]["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_random_strings_encode_like_the_library():
    rng, alphabet = random.Random(0), "abcdeeethinorst  ▁\n1.,é́日ß-_AB<>s/\x1c"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 40))) for _ in range(3000)]
    with open(tokenizer("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    library, codec = sentencepiece.SentencePieceProcessor(model_proto=model), piece_codec.PieceCodec(model)
    assert [codec.encode(t) for t in texts] == library.encode(texts)
    assert [codec.decode(x) for x in library.encode(texts)] == [library.decode(x) for x in library.encode(texts)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_very_long_words_merge_like_the_library(name):
    rng = random.Random(11)
    texts = ["".join(rng.choices(letters, k=size)) for letters in ("ab", "etaoinshr", "abcdefghijklmnopqrstuvwxyz")
             for size in (499, 500, 501, 5000)] + ["a" * 501, "a" * 1000, "ab" * 700, "\u00e9" * 600]
    library = tokenizers.Tokenizer.from_file(tokenizer(name))
    with open(tokenizer(name), encoding="utf-8") as file:
        table = merges.MergeTable(file.read())
    ids, first = table.encode([t.encode() for t in texts])
    for k, text in enumerate(texts):
        assert ids[first[k]:first[k + 1]].tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(table.encode(["".join(rng.choices("abcdefgh", k=1_000_000)).encode()])[0]) < 1_000_000


def test_byte_tokens_equal_the_library():
    rng = random.Random(5)
    parts = ["'", "s", "t", "re", "ve", "ll", "m", "d", "l", "v", "e", " ", " ", "\n", "\t", "\u3000", "\xa0", "1", "\u0663", "\u00e9",
             "\u65e5", "\U0001f600", "<|endoftext|>", "<|", "endoftext|>", "!", "-", "\x1c", "\x85", "S"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(20_000)]
    library = tokenizers.Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    with open(tokenizer("byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = byte_tokens.ByteTokenizer(file.read())
    words_, first = encoder.cut(pa.array(["before", *texts, None, "after"]).slice(1, len(texts) + 1))
    ids = encoder.encode(words_.dictionary).take(words_.indices).to_pylist()
    for k, found in enumerate(library.encode_batch([*texts, ""], add_special_tokens=False)):
        assert np.frombuffer(b"".join(ids[first[k]:first[k + 1]]), dtype="<u4").tolist() == found.ids


def test_ended_tasks_give_their_memory_back():
    def resident() -> int:
        with open("/proc/self/statm") as file:
            return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") >> 20

    kept = []

    @workers.releasing
    def task(batches):
        blocks = [np.ones(8_000) for _ in range(3_000)]
        kept.append(blocks[-1])     # keeps the C library from giving back the end of its heap unasked
        yield resident()

    assert next(found := task([])) - (list(found), resident())[1] > 120


def test_packing_merges_each_word_once(monkeypatch):
    merged, encode = [], merges.MergeTable.encode
    monkeypatch.setattr(merges.MergeTable, "encode", lambda table, words: merged.extend(words) or encode(table, words))
    with open(tokenizer("byte_bpe_50k.json"), encoding="utf-8") as file:
        source = SimpleNamespace(value=file.read())
    batch = pa.record_batch({"doc_id": [*range(600)], "text": ["so it is. it is, so is it! (it) so"] * 600})
    assert sum(b.num_rows for b in packing._pieces(iter([batch, batch]), source, 2, 1024)) == 1200
    assert len(merged) == len(set(merged)) == 10


def test_packing_round_trip(spark):
    texts, docs = corpus(spark)
    library = tokenizers.Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    rows = packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"), capacity=256).collect()
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert sum(r["length"] for r in own) == len(ids) and all(r["length"] == 256 for r in own[1:])
        for r in own:
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes())
    by_sequence = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert by_sequence.get(r["sequence_id"], 0) == r["offset"]
        by_sequence[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(by_sequence.values()) <= 256


def test_packing_is_near_the_bound():
    lengths = np.random.default_rng(0).integers(1, 1024, 20_000)
    filled = np.bincount(packing.pack(lengths, 1024), weights=lengths)
    assert filled.max() <= 1024 and len(filled) < 1.01 * lengths.sum() / 1024


def test_quality_statistics(spark):
    texts, docs = corpus(spark)
    rows = {r["doc_id"]: r for r in quality.quality(docs).collect()}
    for i, text in enumerate(texts):
        split = (text or "").encode().split()
        windows = Counter(zip(split, split[1:], split[2:], strict=False))
        again = {k + j for k in range(len(split) - 2) for j in range(3) if windows[tuple(split[k:k + 3])] > 1}
        assert (rows[i]["n_words"], rows[i]["n_repeat_words"]) == (len(split), len(again))
        assert rows[i]["base_failed"] == (len(split) < 50 or 2 * len(again) > len(split))
    assert rows[0]["kept"] and not rows[14]["kept"] and not rows[4]["kept"]


def test_copies_do_not_move_the_perplexity_band(spark):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("etaoinshr", k=2 + i % 7)) for i in range(500)]
    texts = [rng.choices(vocabulary, k=150) for _ in range(300)]
    near = [[*texts[0][:k % 150], rng.choice(vocabulary), *texts[0][k % 150 + 1:]] for k in range(1500)]

    def judged(rows):
        return quality.quality(spark.createDataFrame(
            [(i, " ".join(t), "aa") for i, t in enumerate(rows)], "doc_id long, text string, lang string")).collect()

    plain = judged(texts)[0]
    for copies in ([texts[0]] * 150, near):      # a third of all rows, and five in six
        rows = judged(texts + copies)
        assert all(r["kept"] for r in rows)
        assert rows[0]["lower"] == pytest.approx(plain["lower"], rel=0.05)
        assert rows[0]["upper"] == pytest.approx(plain["upper"], rel=0.05)


@pytest.mark.parametrize("garbled", [1, 15, 25, 60])
def test_garbled_texts_are_rejected_however_many_there_are(spark, garbled):
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("etaoinshrdlu", k=2 + i % 7)) for i in range(800)]
    texts = [" ".join(rng.choices(vocabulary, k=150)) for _ in range(2000)]
    texts += [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(150))
              for _ in range(garbled)]
    rows = list(enumerate(texts))
    judged = []
    for order in (rows, rows[::-1]):
        docs = spark.createDataFrame([(i, t, "aa") for i, t in order], "doc_id long, text string, lang string")
        judged.append({r["doc_id"]: (r["kept"], round(r["perplexity"], 6)) for r in quality.quality(docs).collect()})
    assert judged[0] == judged[1]
    assert [i for i, (kept, _) in judged[0].items() if not kept] == list(range(2000, 2000 + garbled))


def test_gram_counts_leave_out_the_text_that_holds_most(spark):
    texts = ["abcdefabcdef", "xabcdex", "abcde", "zzzzzzz", "copied text", "copied text", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "code long, text string")
    docs = docs.replace(5, 4, "code")
    copied = spark.createDataFrame([(4, 2)], "code long, copies long")
    found = {r["gram"].to_bytes(5, "big").decode(): r["n"] for r in quality.gram_counts(docs, copied).collect()}
    assert found == {"abcde": 2}


def test_new_grams_stay_new_in_a_large_model():
    rng = np.random.default_rng(3)
    grams = np.unique(rng.integers(0, 1 << 40, 6_000_000, dtype=np.uint64))
    none = np.empty(0, np.uint64), np.empty(0, np.float32)
    known = grams, np.full(len(grams), -1, dtype=np.float32)
    scorer = quality.Scorer([(*none, *none)] * (quality.ORDER - 1) + [(*known, *none)])
    assert (scorer(rng.integers(0, 256, 100_000, dtype=np.uint8)) < -1).mean() > 0.99
    assert (scorer(grams[:1000].astype(">u8").view(np.uint8).reshape(-1, 8)[:, 3:].ravel())[::5] == -1).all()


def test_join_keys_go_to_the_shuffle_alone(spark, monkeypatch):
    columns = {}

    def noted(df, name, settings=None):
        columns.setdefault(name, df.columns)
        return stored(df, name, settings)

    monkeypatch.setattr(jaccard_join, "stored", noted)
    jaccard_join.similar_documents(corpus(spark)[1])
    assert columns["sketches"] == ["doc_id", "n_shingles", "code", "enough"]


def test_repeated_passages_and_their_removal(spark):
    texts, docs = corpus(spark)
    rows = [r for r in repeats.repeated_passages(docs).collect() if r["doc_id"] in (10, 11)]
    shared = " ".join(words(3, 60))
    assert sorted((r["doc_id"], r["n_words"], r["original"], r["original_doc_id"]) for r in rows) == [
        (10, 60, True, 10), (11, 60, False, 10)]
    assert all(texts[r["doc_id"]][r["start_byte"]:r["end_byte"]] == shared for r in rows)
    left = {r["doc_id"]: r["text"] for r in repeats.remove_repeats(docs).collect()}
    assert left[10] == texts[10] and left[11].strip() == " ".join(words(4, 300)) and 3 not in left and left[4] is None


def test_archives_keep_payloads_that_hold_records(spark, tmp_path):
    inner = warc.MARKER + "WARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    html = ["x" * 120, "x" * 120, "short", "short", None, "", inner * 3, "é" * 60, warc.MARKER * 2, "end\r\n\r\n"]
    pages = spark.createDataFrame([(i, None if i == 1 else f"http://a/{i}", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    rows = {r["page_id"]: r for r in warc.archive_pages(pages, str(tmp_path / "warc")).collect()}
    assert len(rows) == len(html)
    for i, text in enumerate(html):
        data = (text or "").encode()
        assert (rows[i]["payload_bytes"], rows[i]["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
    assert [(i, r["refers_to"]) for i, r in rows.items() if r["record_type"] == "revisit"] == [(1, 0)]


def test_languages_are_learned(spark):
    rng, rows = random.Random(0), []
    for i in range(400):
        name, letters = (("aa", "abcde "), ("bb", "vwxyz "))[i % 2]
        rows.append((i, "".join(rng.choices(letters, k=200)), name))
    rows += [(1000, None, "aa"), (1001, "123 !", "bb"), (1002, "abcab cab", None)]
    found = {r["doc_id"]: r for r in language.identify_languages(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(found[i]["lang_pred"] == ("aa", "bb")[i % 2] for i in range(400))
    assert [found[i]["lang_pred"] for i in (1000, 1001, 1002)] == ["und", "und", "aa"]


def test_toxicity_is_learned(spark):
    rng, docs, labels = random.Random(0), [], []
    for i in range(600):
        text = words(1000 + i, 40)
        if i % 3 == 0:
            text[rng.randrange(40)] = rng.choice(["zzbad", "zzbadly", "zzbadder"])
        docs.append((i, " ".join(text), "aa"))
        labels.append((i, int(i % 3 == 0)))
    docs += [(1000, None, None), (1001, "", "aa")]
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(
        spark.createDataFrame(docs, "doc_id long, text string, lang string"),
        spark.createDataFrame(labels, "doc_id long, toxic int")).collect()}
    held = [i for i in range(600) if found[i]["held_out"]]
    assert len(held) > 50 and sum(found[i]["predicted"] == (i % 3 == 0) for i in held) >= 0.95 * len(held)
    assert found[1000]["predicted"] == found[1001]["predicted"] == 0


def test_every_labelled_text_is_learned_from(spark):
    texts = spark.range(3600).selectExpr("id AS doc_id", "concat('word', id, ' and more') AS text", "'aa' AS lang")
    languages = language.train_language_model(texts, "doc_id", "text", "lang")
    assert np.exp(languages.idf.max() - 1) == pytest.approx(3601)
    model = toxicity.train_toxicity_model(
        texts, texts.selectExpr("doc_id", "CAST(doc_id % 12 = 0 AS int) AS toxic"), languages)
    kept = {r[0] for r in texts.where("pmod(xxhash64(doc_id), 4) = 0").select("doc_id").collect()}
    slots, _ = toxicity.word_slots(next(slices(pa.array([" ".join(f"word{i}" for i in range(3600) if i not in kept)]))))
    assert (model.embedding[slots[:, 0]] != toxicity.ToxicityModel().embedding[slots[:, 0]]).any(1).all()


def test_blocks_hold_every_row_and_enough_of_each_label(spark):
    rows = spark.range(1000).selectExpr("id", "IF(id < 5, 'rare', 'common') AS label", "repeat('x', 100) AS data")
    dealt, blocks, labels = deal(rows, "id", "label", "data", block_bytes=10_000, least_rows=20)
    assert (blocks, labels) == (11, ["common", "rare"])
    held = [(r["id"], r["label"], r["block"]) for r in dealt.collect()]
    assert sorted(i for i, label, _ in held if label == "common") == list(range(5, 1000))
    assert sorted((i, b) for i, label, b in held if label == "rare") == [(i, b) for i in range(5) for b in range(11)]
    for width in (1, 2):
        counted = summed(dealt, blocks, lambda block: np.array([len(block), 0, 0.5]), 3, width)
        assert counted.tolist() == [995 + 55, 0, 5.5]


@pytest.mark.parametrize("operator", [
    similar_documents, quality.quality, language.identify_languages, repeats.repeated_passages, repeats.remove_repeats,
    lambda d: token_counts.count_tokens(d, tokenizer("word_bpe_49k.json")),
    lambda d: piece_codec.encoding_digests(d, tokenizer("piece_bpe_32k.model")),
    lambda d: packing.pack_documents(d, tokenizer("byte_bpe_50k.json")),
    lambda d: toxicity.score_toxicity(d, d.selectExpr("doc_id", "1 AS toxic")),
    lambda d: embedding_dedup.near_duplicate_vectors(
        d.selectExpr("doc_id AS vec_id", "array(1.0D) AS embedding", "1 AS label")),
    lambda d: warc.archive_pages(d.selectExpr("doc_id AS page_id", "lang AS url", "text AS html"))])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).count() == 0
