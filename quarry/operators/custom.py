"""User-defined aggregates and row functions.

Python has no merge-capable aggregate interface, so two shapes are offered:

* ``Combiner`` + ``combine_by_key``: a mergeable aggregate given as create, update,
  merge and finish steps over pandas frames. Each task folds its rows into one
  state per key, only those partial states are shuffled, and a second pass merges and finishes them. A hot key therefore costs one
  state per task, and the result does not depend on partitioning.
* ``register_mean_merge``: a pandas aggregate registered by name for SQL that merges
  partial (sum, count) states, which SQL computes with built-in aggregates first.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructType

#: States that a task gathers before it merges them, or passes them on.
HELD_STATES = 200_000
_WHOLE = {pa.int8(): pd.Int8Dtype(), pa.int16(): pd.Int16Dtype(), pa.int32(): pd.Int32Dtype(),
          pa.int64(): pd.Int64Dtype()}


def _ship_by_value() -> None:
    """Send this module's functions to Python workers by value.

    Tasks then run them without ``quarry`` installed on the executors; installing
    the package there (or shipping it with ``--py-files``) works as well.
    """
    try:
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except (ImportError, AttributeError, ValueError):
        pass


_ship_by_value()


@dataclass(frozen=True)
class Combiner:
    """A mergeable aggregate over pandas frames.

    * ``create(rows)`` -> one state row per input row (same index).
    * ``update(states, keys)`` -> the states of equal keys folded into one row per key
      (``states`` holds the key columns beside the state columns).
    * ``merge(states, keys)`` -> partial states of equal keys folded into one row per key,
      in the order in which the keys first appear.
    * ``finish(states)`` -> the result columns from final states (same index).
    * ``state_schema`` / ``result_schema`` -> DDL of the state and result columns.

    ``update`` and ``merge`` are often the same fold; they are separate so that an
    aggregate may treat raw rows and partial states differently.
    """

    create: Callable[[pd.DataFrame], pd.DataFrame]
    update: Callable[[pd.DataFrame, list[str]], pd.DataFrame]
    merge: Callable[[pd.DataFrame, list[str]], pd.DataFrame]
    finish: Callable[[pd.DataFrame], pd.DataFrame]
    state_schema: str
    result_schema: str


def _key_fields(df: DataFrame, keys: list[str]) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                     for f in df.schema.fields if f.name in keys)


def _frame(batch: pa.RecordBatch) -> pd.DataFrame:
    """A pandas frame whose whole numbers stay whole beside NULLs."""
    return batch.to_pandas(types_mapper=_WHOLE.get)


def combine_by_key(df: DataFrame, keys: list[str], values: list[str], agg: Combiner,
                   num_partitions: int | None = None) -> DataFrame:
    """Aggregate ``values`` per key with a user-defined mergeable aggregate.

    Stage 1 (before the shuffle): each task turns its rows into states and folds them
    per key. A task with very many keys passes its states on whenever ``HELD_STATES``
    have gathered. Stage 2: the states are shuffled and sorted on the key by Spark, and
    each task merges them as they stream by, holding one batch at a time. NULL keys
    form a group of their own; a floating-point NaN counts as NULL.
    """
    key_ddl = _key_fields(df, keys)
    state_ddl = f"{key_ddl}, {agg.state_schema}"
    result_ddl = f"{key_ddl}, {agg.result_schema}"
    state_names = StructType.fromDDL(agg.state_schema).fieldNames()
    state_types = to_arrow_schema(StructType.fromDDL(state_ddl))
    result_types = to_arrow_schema(StructType.fromDDL(result_ddl))

    def batch_of(frame: pd.DataFrame, types: pa.Schema) -> pa.RecordBatch:
        return pa.RecordBatch.from_pandas(frame[types.names], schema=types, preserve_index=False)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            rows = _frame(batch)
            states = agg.create(rows[values])
            held.append(agg.update(pd.concat([rows[keys], states], axis=1), keys))
            size += len(held[-1])
            if size >= HELD_STATES:
                held = [agg.merge(pd.concat(held, ignore_index=True), keys)]
                size = len(held[0])
                if size >= HELD_STATES // 2:
                    yield batch_of(held[0], state_types)
                    held, size = [], 0
        if size:
            yield batch_of(agg.merge(pd.concat(held, ignore_index=True), keys), state_types)

    def finished(states: pd.DataFrame) -> pa.RecordBatch:
        states = states.reset_index(drop=True)
        result = agg.finish(states[state_names]).reset_index(drop=True)
        return batch_of(pd.concat([states[keys], result], axis=1), result_types)

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None     # the newest key's state, which the next batch may go on with
        for batch in batches:
            if not batch.num_rows:
                continue
            states = _frame(batch)
            merged = agg.merge(states if last is None else pd.concat([last, states], ignore_index=True), keys)
            last = merged.iloc[-1:]
            if len(merged) > 1:
                yield finished(merged.iloc[:-1])
        if last is not None:
            yield finished(last)

    states = df.select(*keys, *values).mapInArrow(partial, state_ddl)
    shuffled = states.repartition(num_partitions, *keys) if num_partitions else states.repartition(*keys)
    return shuffled.sortWithinPartitions(*keys).mapInArrow(final, result_ddl)


def _fold_sum(states: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    return states.groupby(keys, dropna=False, as_index=False, sort=False).sum(min_count=0)


def mean_combiner() -> Combiner:
    """The arithmetic mean as a mergeable aggregate: state (n, total), NULL when n is 0."""

    def create(rows: pd.DataFrame) -> pd.DataFrame:
        v = rows.iloc[:, 0]
        return pd.DataFrame({"n": v.notna().astype("int64"),
                             "total": v.fillna(0).astype("float64")})

    def finish(states: pd.DataFrame) -> pd.DataFrame:
        n = states["n"].astype("int64")
        mean = (states["total"] / n.where(n > 0)).astype("float64")
        return pd.DataFrame({"n": n, "mean": mean})

    return Combiner(create=create, update=_fold_sum, merge=_fold_sum, finish=finish,
                    state_schema="n bigint, total double", result_schema="n bigint, mean double")


def exact_mean_combiner() -> Combiner:
    """The mean of whole numbers, with an exact integer total: state (n, total)."""

    def create(rows: pd.DataFrame) -> pd.DataFrame:
        v = rows.iloc[:, 0]
        return pd.DataFrame({"n": v.notna().astype("int64"),
                             "total": v.fillna(0).astype("int64")})

    def finish(states: pd.DataFrame) -> pd.DataFrame:
        n = states["n"].astype("int64")
        mean = (states["total"].astype("float64") / n.where(n > 0)).astype("float64")
        return pd.DataFrame({"n": n, "mean": mean})

    return Combiner(create=create, update=_fold_sum, merge=_fold_sum, finish=finish,
                    state_schema="n bigint, total bigint", result_schema="n bigint, mean double")


def register_mean_merge(spark: SparkSession, name: str = "mean_merge") -> str:
    """Register ``name(total, n)``: a SQL aggregate merging partial sums and counts into a mean.

    It returns ``sum(total) / sum(n)`` as a double, or NULL when no value was
    counted (never NaN). Call it over partial states computed with built-in
    ``sum``/``count`` so that only those states reach the Python worker.
    """

    @F.pandas_udf(DoubleType())
    def mean_merge(total: pd.Series, n: pd.Series) -> float:
        count = int(n.fillna(0).sum())
        if count == 0:
            return None
        return float(total.fillna(0).sum()) / count

    spark.udf.register(name, mean_merge)
    return name


def map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply a user function to batches of rows; it may return fewer, as many or more rows.

    ``fn`` takes and returns a pandas frame, so one call handles a whole Arrow batch.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(run, schema)


def register_row_function(spark: SparkSession, name: str, fn: Callable[..., Iterator[tuple]],
                          return_type: str) -> str:
    """Register ``fn`` for SQL as a table function: each call yields zero or more rows.

    ``fn`` takes the call's arguments and yields tuples matching ``return_type``
    (DDL). SQL uses it with ``LATERAL``, e.g.
    ``SELECT l.id, w.* FROM lines l, LATERAL name(l.value) w``. It runs per input
    row in Python, so keep it for logic that Spark's functions cannot express.
    """
    from pyspark.sql.functions import udtf

    class RowFunction:
        def eval(self, *args):
            yield from fn(*args)

    spark.udtf.register(name, udtf(RowFunction, returnType=return_type))
    return name
