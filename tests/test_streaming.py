"""Streams: several batches and a restart from the checkpoint equal the batch result."""

from __future__ import annotations

import os
from collections import Counter
from quarry.session import scratch_path, session_conf
from quarry.streaming import jobs


def _write(folder: str, name: str, lines: list[str]) -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("".join(line + "\n" for line in lines))


def test_word_count_stream_survives_restart(spark):
    folder, out, ckpt = (scratch_path(spark, p) for p in ("in", "out", "ckpt"))
    first = {"a/1.txt": ["x y  x", ""], "a/2.txt": ["\ty Ünï"]}
    second = {"b/3.txt": ["x x x", "z"]}
    for name, lines in first.items():
        _write(folder, name, lines)
    jobs.word_count_stream(spark, folder, out, ckpt, max_files_per_trigger=1)
    for name, lines in second.items():
        _write(folder, name, lines)
    got = {r["word"]: r["n"] for r in
           jobs.word_count_stream(spark, folder, out, ckpt, max_files_per_trigger=1).collect()}
    want = Counter(w for lines in [*first.values(), *second.values()] for line in lines
                   for w in line.split(" ") if w)
    assert got == dict(want)


def test_batches_bounded_by_bytes_take_many_small_files(spark):
    folder = scratch_path(spark, "small")
    for k in range(12):
        _write(folder, f"{k}.txt", ["x y"])
    for size, batches in ((1 << 20, 1), (16, 3)):
        out, ckpt = scratch_path(spark, "out"), scratch_path(spark, "ckpt")
        counts = jobs.word_count_stream(spark, folder, out, ckpt, max_bytes_per_trigger=size)
        assert {r["word"]: r["n"] for r in counts.collect()} == {"x": 12, "y": 12}
        assert spark.read.parquet(f"{out}/_published").count() == batches


def test_topic_ingest_exactly_once_across_restart(spark):
    folder, out, ckpt = (scratch_path(spark, p) for p in ("tin", "tout", "tckpt"))
    # Topic-hit files made up for the test: headers, an empty topic, a bad count, extra fields.
    _write(folder, "p0/u1.csv", ["id,topic,hits", "u1,Hive,3", "u2,,x", " id , topic , hits"])
    jobs.topic_ingest_stream(spark, folder, out, ckpt)
    _write(folder, "p1/u2.csv", ["id,topic,hits", "u3", "myself,spark, 7 ,extra"])
    rows = jobs.topic_ingest_stream(spark, folder, out, ckpt).collect()
    got = sorted(tuple(r) for r in rows)
    assert got == [("p0/u1.csv", "u1", "Hive", 3), ("p0/u1.csv", "u2", "", None),
                   ("p1/u2.csv", "myself", "spark", 7), ("p1/u2.csv", "u3", None, None)]


def test_station_average_stream_restart(spark):
    from quarry.plans.weather import STORM_SCHEMA

    folder, out, ckpt = (scratch_path(spark, p) for p in ("sin", "sout", "sckpt"))
    # Readings made up for the test: station id, temperature, everything else empty.
    def line(rid, station, temp):
        fields = [str(rid), "" if station is None else str(station)] + [""] * 7 + \
                 ["" if temp is None else str(temp)] + [""] * 4
        return ",".join(fields)

    _write(folder, "d1/a.csv", [line(1, 7, 10), line(2, 7, None), line(3, None, 4)])
    jobs.station_temperature_stream(spark, folder, STORM_SCHEMA, out, ckpt)
    _write(folder, "d2/b.csv", [line(4, 7, 20), line(4, 7, 20)])
    got = {r["station_id"]: (r["avg_temperature"], r["n_readings"]) for r in
           jobs.station_temperature_stream(spark, folder, STORM_SCHEMA, out, ckpt).collect()}
    assert got == {7: (50 / 3, 4), None: (4.0, 1)}


def test_word_count_stream_recovers_from_a_failed_batch(spark):
    import pytest
    from pyspark.errors import StreamingQueryException

    folder, out, ckpt = (scratch_path(spark, p) for p in ("fin", "fout", "fckpt"))
    files = {f"d{i}/f.txt": [f"w{i} w{i % 3}", "common"] for i in range(6)}
    for name, lines in files.items():
        _write(folder, name, lines)
    seen = {"batches": 0}

    def fail_on_third(batch):
        seen["batches"] += 1
        if seen["batches"] == 3:
            raise RuntimeError("publishing interrupted")
        return batch

    counts = jobs.stream_word_count(jobs.stream_text_source(spark, folder, 1))
    with pytest.raises(StreamingQueryException):
        jobs.run_to_end(jobs.stream_snapshot_sink(counts, out, ckpt, transform=fail_on_third), 300)
    # Restart from the checkpoint: the failed batch is run again, nothing is counted twice.
    got = {r["word"]: r["n"] for r in
           jobs.word_count_stream(spark, folder, out, ckpt, max_files_per_trigger=1).collect()}
    want = Counter(w for lines in files.values() for line in lines for w in line.split(" ") if w)
    assert got == dict(want)
    # Every snapshot is kept, one published attempt per batch (the failure struck
    # before the third batch wrote anything).
    import glob as _glob

    attempts = _glob.glob(os.path.join(out, "batch=*", "attempt=*"))
    published = spark.read.parquet(os.path.join(out, "_published")).collect()
    assert len({r["batch_id"] for r in published}) == 6
    assert len(attempts) == len(published) == 6


def test_a_reading_is_kept_once_however_late_its_copy_comes(spark):
    """Deliveries made up for the test, cut into files and runs in three ways, with a stop in between."""
    from quarry.plans.weather import DELIVERY_SCHEMA

    # Delivery and reading; copies come in the same file, the next one, and more than a year later.
    deliveries = [(1, 7), (2, 7), (3, 8), (4, 8), (5, 7), (6, 9), (7, 9), (8, 8), (9, 10)]
    days = [1, 1, 1, 2, 2, 2, 3, 420, 420]

    def line(delivery, reading, day):
        stamp = f"20{20 + day // 365:02d}-01-01T00:{day % 60:02d}:{delivery:02d}.000000"
        return f'{delivery},{reading},,2019-12-31,{delivery * 10},,{stamp},"d{day}.csv"'

    results = []
    for runs in ([range(9)], [range(4), range(4, 9)], [range(i, i + 1) for i in range(0, 9)]):
        folder, out, ckpt = (scratch_path(spark, p) for p in ("din", "dout", "dckpt"))
        for run in runs:
            by_day = {}
            for i in run:
                # Lines of one file are in no order.
                by_day.setdefault(days[i], []).insert(0, line(*deliveries[i], days[i]))
            for day, lines in by_day.items():
                _write(folder, f"{day:03d}/{run[0]}.csv", lines)
                stamp = 1_600_000_000 + 86_400 * day + run[0]
                os.utime(os.path.join(folder, f"{day:03d}/{run[0]}.csv"), (stamp, stamp))
            table = jobs.delivery_ingest_stream(spark, folder, DELIVERY_SCHEMA, out, ckpt, max_files_per_trigger=2)
        results.append(sorted((r["reading_id"], r["delivery_id"], r["temperature"], r["station_id"]) for r in table.collect()))
    assert results == [[(7, 1, 10, None), (8, 3, 30, None), (9, 6, 60, None), (10, 9, 90, None)]] * 3


def test_storm_ingest_repeats_no_rows_when_a_written_batch_was_not_committed(spark):
    """Readings made up for the test; some files and rows are delivered twice and stay as delivered."""
    from quarry.plans.weather import STORM_SCHEMA

    folder, out, ckpt = (scratch_path(spark, p) for p in ("iin", "iout", "ickpt"))

    def deliver(*numbers):
        for n in numbers:
            _write(folder, f"d/{n}.csv", [f"{i},{n}" + "," * 12 for i in (n, n, n + 100)])

    deliver(1, 2, 3)
    jobs.storm_ingest_stream(spark, folder, STORM_SCHEMA, out, ckpt, max_files_per_trigger=1)
    # The job stopped after its last batch was written, but before the batch was noted as done.
    commits = os.path.join(ckpt.removeprefix("file:"), "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    deliver(4, 5)
    table = jobs.storm_ingest_stream(spark, folder, STORM_SCHEMA, out, ckpt, max_files_per_trigger=2)
    assert Counter((r["reading_id"], r["station_id"]) for r in table.collect()) == Counter(
        (i, n) for n in range(1, 6) for i in (n, n, n + 100))


def test_listing_settings_hold_from_the_start(spark):
    folder, out, ckpt = (scratch_path(spark, p) for p in ("many", "mout", "mckpt"))
    for k in range(50):
        _write(folder, f"{k}/a.txt", ["x"])
    context, tracker = spark.sparkContext, spark.sparkContext.statusTracker()
    context.setJobGroup("many-folders", "one file in each of many folders")
    try:
        counts = jobs.word_count_stream(spark, folder, out, ckpt, conf={
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000"})
        assert [tuple(r) for r in counts.collect()] == [("x", 50)]
        stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("many-folders")
                  for s in tracker.getJobInfo(j).stageIds]
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    # A listing job would have a task for each folder.
    assert stages and all(s.numTasks < 50 for s in stages if s)


def test_state_is_kept_in_few_partitions(spark):
    folder = scratch_path(spark, "state_in")
    _write(folder, "a.txt", ["x y", "x"])
    for conf, partitions in ((None, jobs.STATE_PARTITIONS), ({"spark.sql.shuffle.partitions": "3"}, 3)):
        out, ckpt = scratch_path(spark, "state_out"), scratch_path(spark, "state_ckpt")
        with session_conf(spark, {"spark.sql.shuffle.partitions": "60"}):
            counts = jobs.word_count_stream(spark, folder, out, ckpt, conf=conf)
            assert {r["word"]: r["n"] for r in counts.collect()} == {"x": 2, "y": 1}
        assert len([p for p in os.listdir(f"{ckpt}/state/0") if p.isdigit()]) == partitions


def test_station_average_keeps_its_state_in_few_partitions(spark):
    from quarry.plans.weather import STORM_SCHEMA

    folder, out, ckpt = (scratch_path(spark, p) for p in ("avg_in", "avg_out", "avg_ckpt"))
    # One reading made up for the test: only its number, station and temperature are filled.
    filled = {"reading_id": "1", "station_id": "7", "temperature": "20"}
    _write(folder, "a.csv", [",".join(filled.get(name, "") for name in STORM_SCHEMA.names)])
    with session_conf(spark, {"spark.sql.shuffle.partitions": "60"}):
        rows = jobs.station_temperature_stream(spark, folder, STORM_SCHEMA, out, ckpt).collect()
    assert [(r["station_id"], r["n_readings"]) for r in rows] == [(7, 1)]
    assert len([p for p in os.listdir(f"{ckpt}/state/0") if p.isdigit()]) == jobs.STATE_PARTITIONS


def test_delivery_ingest_keeps_its_state_in_few_partitions(spark):
    from quarry.plans.weather import DELIVERY_SCHEMA

    folder, out, ckpt = (scratch_path(spark, p) for p in ("del_in", "del_out", "del_ckpt"))
    # One reading made up for the test and delivered twice; the other fields are empty.
    lines = [",".join({"reading_id": "1", "delivery_id": d}.get(name, "") for name in DELIVERY_SCHEMA.names)
             for d in ("5", "6")]
    _write(folder, "a.csv", lines)
    with session_conf(spark, {"spark.sql.shuffle.partitions": "60"}):
        rows = jobs.delivery_ingest_stream(spark, folder, DELIVERY_SCHEMA, out, ckpt).collect()
    assert [(r["reading_id"], r["delivery_id"]) for r in rows] == [(1, 5)]
    assert len([p for p in os.listdir(f"{ckpt}/state/0") if p.isdigit()]) == jobs.STATE_PARTITIONS
