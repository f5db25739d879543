"""Malformed input is refused or kept as it is, never silently changed. All texts are made up."""

from __future__ import annotations

import os

import pytest
from quarry.plans import retail, text
from quarry.session import scratch_path
from quarry.sources.files import scan_text_glob
from quarry.streaming import jobs


@pytest.mark.parametrize("field", range(6))
def test_a_bad_number_in_any_field_fails_the_scan(spark, tmp_path, field):
    row = ["1", "2", "3", "4", "400.0", "100.0"]      # priced above the limit, so not in the result
    row[field] = "x"
    (tmp_path / "lines.csv").write_text("1,2,3,4,40.0,10.0\n" + ",".join(row) + "\n")
    with pytest.raises(Exception, match="not a number"):
        retail.lines_priced_below_from_csv(spark, str(tmp_path)).collect()


def test_unusual_line_characters_survive(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes("a\rb\r\nc\u2028d\n".encode())
    assert sorted(r["value"] for r in scan_text_glob(spark, str(tmp_path)).collect()) == ["a\rb\r", "c\u2028d"]
    root = scratch_path(spark, "lines")
    spark.createDataFrame([("x\u2028y x\u2028y the",)], "value string").write.parquet(f"{root}/text_lines.parquet")
    assert [tuple(r) for r in text.ranked_word_count(spark, root).collect()] == [("x\u2028y", 2)]


def test_streams_take_files_with_old_stamps_after_a_restart(spark, tmp_path):
    arriving, out = tmp_path / "in", str(tmp_path / "out")
    arriving.mkdir()
    (arriving / "new.txt").write_text("a b\n")
    jobs.word_count_stream(spark, str(arriving), out, str(tmp_path / "first"))
    (arriving / "old.txt").write_text("a\n")
    os.utime(arriving / "old.txt", (os.path.getmtime(arriving / "new.txt") - 30 * 86400,) * 2)
    counts = jobs.word_count_stream(spark, str(arriving), out, str(tmp_path / "first"))
    assert sorted(map(tuple, counts.collect())) == [("a", 2), ("b", 1)]
    (arriving / "late.txt").write_text("c\n")
    counts = jobs.word_count_stream(spark, str(arriving), out, str(tmp_path / "second"))
    assert sorted(map(tuple, counts.collect())) == [("a", 2), ("b", 1), ("c", 1)]


def test_hidden_files_are_named_instead_of_skipped(spark, tmp_path):
    (tmp_path / "a b").mkdir()
    (tmp_path / "a b" / "x.txt").write_text("one\n")
    (tmp_path / "_SUCCESS").write_text("")
    assert [r["value"] for r in scan_text_glob(spark, str(tmp_path)).collect()] == ["one"]
    (tmp_path / "a b" / "_notes.txt").write_text("two\n")
    (tmp_path / ".kept").write_text("three\n")
    with pytest.raises(ValueError, match=r"2 files.*\.kept.*_notes\.txt"):
        scan_text_glob(spark, str(tmp_path))
