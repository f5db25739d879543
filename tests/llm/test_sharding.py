"""Shards chosen by key, on rows made up for the tests."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from quarry.llm.sharding import assign_shards, jump, write_shards
from quarry.llm.storage import shared_path


def plain(key: int, shards: int) -> int:
    """The shard of one key with whole numbers of any size."""
    key, at, following = key % (1 << 64), -1, 0
    while following < shards:
        at = following
        key = (key * 2862933555777941757 + 1) % (1 << 64)
        following = int((at + 1) * ((1 << 31) / ((key >> 33) + 1)))
    return at


def test_jump_equals_the_plain_form():
    keys = np.random.default_rng(1).integers(-(1 << 63), 1 << 63, 2000, dtype=np.int64)
    for shards in (1, 2, 24, 1000):
        assert jump(keys, shards).tolist() == [plain(int(k), shards) for k in keys]
    with pytest.raises(ValueError):
        jump(keys, 0)


def test_an_appended_shard_takes_its_share_and_nothing_else_moves():
    keys = np.random.default_rng(2).integers(-(1 << 63), 1 << 63, 100_000, dtype=np.int64)
    for shards in (1, 5, 24):
        old, new = jump(keys, shards), jump(keys, shards + 1)
        assert (new[new != old] == shards).all()
        assert abs((new != old).mean() - 1 / (shards + 1)) < 0.01
        assert abs(np.bincount(new) * (shards + 1) / len(keys) - 1).max() < 0.1


def test_slots_have_no_gaps(spark):
    """A third of the rows share one key, others have none, and column names clash."""
    rows = [(7 if i % 3 == 0 else None if i % 10 == 0 else i, f"t{i}", 5) for i in range(3000)]
    table = spark.createDataFrame(rows, "id long, text string, shard int").repartition(7)
    found = assign_shards(table, "id", 4)
    assert found.columns == ["id", "text", "shard", "slot", "grown_shard"]
    slots, of_key = defaultdict(list), defaultdict(set)
    for r in found.collect():
        slots[r["shard"]].append(r["slot"])
        of_key[r["id"]].add((r["shard"], r["grown_shard"]))
    assert sum(map(len, slots.values())) == 3000 and slots.keys() <= set(range(4))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(places) == 1 for places in of_key.values())
    assert all(grown in (shard, 4) for places in of_key.values() for shard, grown in places)
    path = shared_path(spark, "shards")
    write_shards(found, path)
    assert {r["shard"]: r["count"] for r in spark.read.parquet(path).groupBy("shard").count().collect()} == {
        s: len(v) for s, v in slots.items()}
    assert assign_shards(table.limit(0), "id", 4).collect() == []
