"""Written outputs: file counts, headers, order, compression and folders."""

from __future__ import annotations

import csv
import glob
import gzip
import os

from quarry.plans import feedback, staff, text
from quarry.session import load, scratch_path


def _one_part(path: str) -> str:
    parts = [p for p in glob.glob(os.path.join(path, "part-*")) if os.path.getsize(p) > 0]
    assert len(parts) == 1, parts
    return parts[0]


def test_names_sorted_single_file(spark, sf001):
    out = scratch_path(spark, "names")
    staff.names_sorted_single_file(spark, sf001, out_path=out)
    with open(_one_part(out), newline="", encoding="utf-8") as handle:
        rows = list(csv.reader(handle))
    keys = [(r[1], r[2], r[0]) for r in rows]
    assert keys == sorted(keys) and len(rows) == load(spark, sf001, "employees").count()


def test_ranked_words_gzip_in_rank_order(spark, sf001):
    out = scratch_path(spark, "ranked")
    text.ranked_word_count(spark, sf001, out_path=out)
    parts = sorted(glob.glob(os.path.join(out, "part-*.gz")))
    lines = [line for p in parts for line in gzip.open(p, "rt", encoding="utf-8").read().splitlines()]
    pairs = [(int(line.rsplit(",", 1)[1][:-1]), line[1:].rsplit(",", 1)[0]) for line in lines]
    assert pairs == sorted(pairs, key=lambda p: (-p[0], p[1].encode("utf-8")))


def test_feedback_routing_writes_two_folders(spark, sf001):
    out = scratch_path(spark, "routing")
    feedback.feedback_date_routing(spark, sf001, out_path=out)
    assert sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, "is_valid=*"))) == \
        ["is_valid=false", "is_valid=true"]


def test_price_with_tax_lines(spark, sf001):
    from quarry.plans import retail

    out = scratch_path(spark, "tax")
    rows = retail.price_with_tax_job(spark, sf001, out_path=out).collect()
    lines = spark.read.text(out).collect()
    assert len(lines) == len(rows)
    first = next(r for r in rows if r["order_item_product_price"] is not None)
    expected = f"({first['order_item_id']},{first['order_item_product_price']!r},"
    assert any(line["value"].startswith(expected) for line in lines)
    assert all(line["value"].startswith("(") and line["value"].endswith(")") for line in lines)


def test_staff_threeway_lines_in_id_order(spark, sf001):
    out = scratch_path(spark, "threeway")
    staff.staff_threeway_join(spark, sf001, out_path=out)
    parts = sorted(p for p in glob.glob(os.path.join(out, "part-*")) if os.path.getsize(p) > 0)
    ids = [line[1:].split(",", 1)[0] for p in parts
           for line in open(p, encoding="utf-8").read().splitlines()]
    assert ids and ids == sorted(ids)
