"""Column helpers on hand-made values."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.functions.text import explode_words, fields, split_literal, trim_control, words


def one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_split_literal_treats_separators_literally(spark):
    df = one_col(spark, ["a|b||", "x.y", "p+q"])
    got = [r["p"] for r in df.select(split_literal("v", "|").alias("p")).collect()]
    assert got[0] == ["a", "b", "", ""]
    assert [r["p"] for r in df.select(split_literal("v", ".").alias("p")).collect()][1] == ["x", "y"]
    assert [r["p"] for r in df.select(split_literal("v", "+").alias("p")).collect()][2] == ["p", "q"]


def test_trim_control_removes_tabs_and_newlines_only_at_edges(spark):
    df = one_col(spark, ["\t a b \n", "\x01x\x1f", "  ", None])
    got = [r["t"] for r in df.select(trim_control("v").alias("t")).collect()]
    assert got == ["a b", "x", "", None]


def test_fields_trims_each_piece(spark):
    df = one_col(spark, [" id , topic ,hits"])
    assert df.select(fields("v", ",").alias("f")).collect()[0]["f"] == ["id", "topic", "hits"]


def test_exploded_words_equal_filtered_words(spark):
    values = ["a  b", "", "  ", "\tx y\t", "é ü"]
    df = one_col(spark, values)
    pieces, is_word = explode_words(F.col("v"))
    exploded = sorted(r["word"] for r in df.select(pieces).where(is_word).collect())
    listed = sorted(w for r in df.select(words("v").alias("w")).collect() for w in (r["w"] or []))
    brute = sorted(w for v in values for w in v.split(" ") if w)
    assert exploded == listed == brute
