"""The command line lists the jobs and runs one into a Parquet folder."""

from __future__ import annotations

from quarry import cli
from quarry.session import scratch_path


def test_list_names_every_job(capsys):
    assert cli.main(["list"]) == 0
    out = capsys.readouterr().out.splitlines()
    assert [line.split(": ")[0] for line in out] == sorted(cli.JOBS)
    assert all(line.split(": ", 1)[1] for line in out)


def test_run_writes_parquet(spark, sf001):
    out = scratch_path(spark, "cli")
    assert cli.main(["run", "quantity_frequency", sf001, out]) == 0
    assert spark.read.parquet(out).count() == \
        spark.read.parquet(f"{sf001}/order_items.parquet").select("order_item_quantity").distinct().count()


def test_stream_command_continues_from_checkpoint(spark, capsys):
    import os

    src, out, ckpt = (scratch_path(spark, p) for p in ("cli-in", "cli-out", "cli-ckpt"))
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w") as handle:
        handle.write("x y x\n")
    assert cli.main(["stream", "word_count", src, out, ckpt]) == 0
    with open(os.path.join(src, "b.txt"), "w") as handle:
        handle.write("z\n")
    assert cli.main(["stream", "word_count", src, out, ckpt, "--files-per-batch", "1"]) == 0
    counts = capsys.readouterr().out.split()
    assert counts[-2:] == ["2", "3"]


def test_every_listed_job_runs(spark, data_root):
    import os

    tables = os.path.join(data_root, "sf0.001")
    for name, job in sorted(cli.JOBS.items()):
        df = job(spark, tables)
        df.write.format("noop").mode("overwrite").save()
        assert df.columns, name
