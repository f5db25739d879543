"""Spatial search, series, audits, similar names and the search index on rows made up for the tests."""

from __future__ import annotations

import datetime
import math
import random

import pytest

from quarry.operators.audit import load_audit
from quarry.operators.similar import one_edit_apart
from quarry.operators.spatial import nearest


def km(lat1, lon1, lat2, lon2):
    lat1, lon1, lat2, lon2 = map(math.radians, (lat1, lon1, lat2, lon2))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


@pytest.mark.parametrize("count", [1, 60])
def test_nearest_equals_a_full_comparison(spark, count):
    """Also at the poles, across the date line, on the far side of the globe and between equal distances."""
    rng = random.Random(count)
    targets = [(i, rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(count)]
    targets += [(901, 0.0, 179.9), (900, 0.0, 179.9), (902, 89.9, 10.0)] if count > 1 else []
    places = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(80)]
    places += [(90.0, 0.0), (-90.0, 77.0), (0.0, -179.9), (89.95, -170.0), (0.0, 179.9), (0.0, 179.9), (None, 1.0)]
    found = nearest(spark.createDataFrame(places, "latitude double, longitude double"),
                    spark.createDataFrame(targets, "station long, latitude double, longitude double"), "station").collect()
    assert len(found) == len(set(places)) - 1
    for r in found:
        distance, target = min((km(r["latitude"], r["longitude"], lat, lon), i) for i, lat, lon in targets)
        assert r["distance_km"] == pytest.approx(distance, abs=1e-6)
        assert r["nearest_id"] == target


def test_audit_counts_exact_repeats(spark):
    rows = [(1, "a", None, {"x": 1, "y": 2}), (1, "a", None, {"y": 2, "x": 1}), (1, "a ", None, None), (1, None, "a", None),
            (1, "a", None, None), (None, None, None, None), (None, None, None, None)]
    table = spark.createDataFrame(rows, "`n.o` int, b string, c string, d map<string,int>")
    found = {r[0]: tuple(r)[1:] for r in load_audit({"odd": table, "empty": table.limit(0)}).collect()}
    assert found == {"odd": (7, 5, 2 + 2 + 2 + 2 + 4 + 4), "empty": (0, 0, 0)}


def test_audit_takes_equal_numbers_as_repeats(spark):
    nan = float("nan")
    table = spark.createDataFrame([(0.0, [nan]), (-0.0, [nan]), (nan, [-0.0]), (nan, [0.0]), (nan, None), (None, [None])],
                                  "a double, b array<double>")
    assert [tuple(r) for r in load_audit({"numbers": table}).collect()] == [("numbers", 6, 4, 2)]


def test_names_one_edit_apart_equal_a_full_comparison(spark):
    rng = random.Random(2)
    names = sorted({"".join(rng.choices("ab é", k=rng.randrange(6))) for _ in range(150)} | {"aaaa", "aaaaa", "日本", "日木", ""})

    def close(x, y):
        if len(x) == len(y):
            return sum(a != b for a, b in zip(x, y)) == 1
        x, y = sorted((x, y), key=len)
        return len(y) == len(x) + 1 and any(y[:i] + y[i + 1:] == x for i in range(len(y)))

    table = spark.createDataFrame([(n, len(n)) for n in names] + [(None, 0)], "name string, size int")
    found = [tuple(r) for r in one_edit_apart(table, "name").select("name_a", "name_b", "size_a").collect()]
    assert sorted(found) == sorted((x, y, len(x)) for x in names for y in names if x < y and close(x, y))
