"""A task that fails once is retried and the result is unchanged.

Runs in its own process on ``local[2,4]`` (tasks may be retried up to four times).
The user aggregate raises on the first attempt of one task, as a lost executor
would interrupt it; the retried task recomputes the same states from its input.
"""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

SCRIPT = textwrap.dedent("""
    import sys
    import pandas as pd
    from pyspark import TaskContext
    from pyspark.sql import SparkSession, functions as F
    from quarry.operators.custom import Combiner, combine_by_key, exact_mean_combiner

    spark = (SparkSession.builder.master("local[2,4]").config("spark.ui.enabled", "false")
             .config("spark.sql.shuffle.partitions", "4").getOrCreate())
    base = exact_mean_combiner()

    def flaky_create(rows: pd.DataFrame) -> pd.DataFrame:
        ctx = TaskContext.get()
        if ctx is not None and ctx.partitionId() == 1 and ctx.attemptNumber() == 0:
            raise RuntimeError("first attempt interrupted")
        return base.create(rows)

    flaky = Combiner(create=flaky_create, update=base.update, merge=base.merge,
                     finish=base.finish, state_schema=base.state_schema,
                     result_schema=base.result_schema)
    df = spark.createDataFrame([(i % 7, i % 5 if i % 11 else None) for i in range(5000)],
                               "k long, v int").repartition(4)
    got = {r["k"]: (r["n"], r["mean"]) for r in combine_by_key(df, ["k"], ["v"], flaky).collect()}
    want = {r["k"]: (r["n"], r["m"]) for r in
            df.groupBy("k").agg(F.count("v").alias("n"), F.avg("v").alias("m")).collect()}
    assert got == want, (got, want)
    print("retried-ok")
""")


def test_failed_task_is_retried_with_the_same_result(tmp_path):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run([sys.executable, "-c", SCRIPT], cwd=tmp_path, env=env,
                          capture_output=True, text=True, timeout=600)
    assert "retried-ok" in done.stdout, done.stderr[-3000:]
    assert "first attempt interrupted" in done.stderr
