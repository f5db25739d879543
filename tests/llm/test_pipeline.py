"""Stages of the corpus pipeline on small tables. All texts are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline


def test_texts_stay_where_no_language_is_known(spark):
    texts = ["some words", "\u65e5\u672c", None, "", "12 !?", "\u00e9"] * 4
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    left = corpus_pipeline.known_language(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [i for i in range(24) if i % 6 in (0, 1, 5)]


def test_a_document_delivered_twice_is_kept_once(spark):
    long = " ".join(f"word{k}" for k in range(50))
    rows = [(1, long, "en"), (1, long, "en"), (2, "a b c", None), (2, "a b c d", None), (2, None, "en"), (3, long, "en"),
            (4, "x y z", "en"), (5, None, None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    left = corpus_pipeline.distinct_documents(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect())) == [(1, long, "en"), (2, "a b c d", None), (4, "x y z", "en"), (5, None, None)]


def sentences(seed: int, count: int) -> str:
    rng = random.Random(seed)
    lexicon = ["the", "river", "runs", "past", "old", "stone", "houses", "and", "people", "walk", "there", "every", "morning",
               "with", "bread", "from", "market", "while", "children", "play", "near", "water", "under", "green", "trees"]
    return " ".join(rng.choice(lexicon) for _ in range(count))


def test_a_short_second_delivery_never_removes_the_full_document(spark):
    rows = [(i, sentences(i, 120), "en") for i in range(60)]
    cut = [(i, text[:60], "en") for i, text, _ in rows[:5]]
    docs = spark.createDataFrame([*rows, *cut, (90, "too short", "en"), (91, None, None)], "doc_id long, text string, lang string")
    left = corpus_pipeline.quality_rules(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect())) == rows


def test_passages_and_packing(spark):
    shared = sentences(500, 80)
    rows = [(1, f"{shared} {sentences(1, 60)}", "en"), (2, f"{sentences(2, 60)} {shared}", "en"), (3, None, None), (4, "", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    left = {r["doc_id"]: r["text"] for r in corpus_pipeline.distinct_passages(spark, docs, "").collect()}
    assert left[1] == rows[0][1] and left[2].split() == sentences(2, 60).split() and left[3] is None and left[4] == ""
    pieces = corpus_pipeline.packed_sequences(spark, docs, "").collect()
    assert {r["doc_id"] for r in pieces} == {1, 2, 3, 4}


def test_all_stages_over_one_folder(spark, tmp_path):
    rows = [(i, sentences(i, 150), "en") for i in range(80)]
    rows += [(100, rows[0][1], "en"), (101, rows[1][1] + " extra", "en"), (0, rows[0][1][:50], "en"), (102, "", None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == set(range(80))
