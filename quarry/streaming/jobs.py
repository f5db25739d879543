"""Streaming jobs over files that arrive in a folder.

* Running aggregates keep their state in the checkpoint; after every micro-batch
  the complete result is published as a new snapshot (``foreachBatch``), so a
  restart from the checkpoint continues the counts without loss or double
  counting, and readers only ever see complete snapshots. There is no watermark: late rows always count, and state grows with
  the number of keys, so use them for bounded key sets.
* Ingest jobs append to a Parquet folder through the file sink, whose commit log
  makes each file's rows land exactly once across stops and restarts.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from quarry.functions.text import explode_words
from quarry.sources.files import relative_file_path
from quarry.plans.topics import parse_topic_lines
from quarry.session import SMALL_FILE_SETTINGS, run_token, session_conf

# Files count as new whatever their modification time; Spark's own default skips, after a restart,
# those stamped a week before the newest.
ANY_AGE = "36500d"

# Read with this as the NULL marker, an empty CSV field stays an empty string.
_NO_NULL_MARKER = "\u0000<null>\u0000"


def _bounded(reader: DataStreamReader, files: int | None, size: int | None) -> DataStreamReader:
    if files:
        reader = reader.option("maxFilesPerTrigger", str(files))
    return reader.option("maxBytesPerTrigger", str(size)) if size else reader


def stream_csv_source(spark: SparkSession, folder: str, schema: StructType | str, sep: str = ",",
                      header: bool = False, max_files_per_trigger: int | None = None,
                      trim: bool = False, quote: bool = True,
                      empty_is_null: bool = True, max_file_age: str = ANY_AGE,
                      max_bytes_per_trigger: int | None = None) -> DataFrame:
    """CSV files arriving in ``folder`` (searched recursively), read with a fixed schema.

    Files are taken in modification-time order. Files stamped more
    than ``max_file_age`` before the newest one are ignored; by default none are.
    A micro-batch is bounded by a number of files or, where these may be tiny, by their bytes;
    the two exclude each other.
    """
    reader = (spark.readStream.schema(schema)
              .option("recursiveFileLookup", "true")
              .option("sep", sep)
              .option("header", str(header).lower())
              .option("ignoreLeadingWhiteSpace", str(trim).lower())
              .option("ignoreTrailingWhiteSpace", str(trim).lower()))
    if not quote:
        reader = reader.option("quote", "\u0000").option("escape", "\u0000")
    if not empty_is_null:
        reader = reader.option("nullValue", _NO_NULL_MARKER)
    reader = _bounded(reader, max_files_per_trigger, max_bytes_per_trigger)
    return reader.option("maxFileAge", max_file_age).csv(folder)


def stream_text_source(spark: SparkSession, folder: str,
                       max_files_per_trigger: int | None = None,
                       max_file_age: str = ANY_AGE, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Text files arriving in ``folder`` (searched recursively), one row per line."""
    reader = spark.readStream.option("recursiveFileLookup", "true")
    reader = _bounded(reader, max_files_per_trigger, max_bytes_per_trigger)
    return reader.option("maxFileAge", max_file_age).option("lineSep", "\n").text(folder)


def stream_grouped_avg(stream: DataFrame, keys: list[str], col: str, avg_name: str = "avg",
                       count_name: str = "n") -> DataFrame:
    """Running mean of ``col`` and row count per key (keys and measure kept apart)."""
    return stream.groupBy(*keys).agg(F.avg(col).alias(avg_name),
                                     F.count(F.lit(1)).alias(count_name))


def stream_word_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """Running count of each word over a line stream."""
    pieces, is_word = explode_words(F.col(col))
    return (lines.select(pieces).where(is_word)
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def stream_snapshot_sink(aggregate: DataFrame, target: str, checkpoint: str,
                         available_now: bool = True,
                         transform: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Publish the complete aggregate under ``target`` after every batch, never deleting.

    Each batch attempt writes the whole current result to its own folder
    (``target/batch=<id>/attempt=<token>``) and only then appends a one-row record
    to ``target/_published``. A batch that fails half-way leaves an unpublished
    folder behind; the rerun after a restart writes and publishes a new attempt with
    the same content. ``latest_snapshot`` reads the one published last, so a
    reader never sees a half-written result, nor that of an earlier stream whose batch
    numbers were higher. Old snapshots are kept; pruning them is
    left to whoever owns the folder.
    """
    spark = aggregate.sparkSession

    def publish(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        folder = f"{target.rstrip('/')}/batch={batch_id:012d}/attempt={run_token()}"
        out.write.mode("errorifexists").parquet(folder)
        mark = spark.createDataFrame([(time.time_ns(), batch_id, folder)],
                                     "published long, batch_id long, folder string")
        mark.coalesce(1).write.mode("append").parquet(f"{target.rstrip('/')}/_published")

    writer = (aggregate.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(publish))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_snapshot(spark: SparkSession, target: str) -> DataFrame:
    """The newest published snapshot under ``target`` (see ``stream_snapshot_sink``)."""
    marks = spark.read.parquet(f"{target.rstrip('/')}/_published")
    # One small row: the folder published last.
    newest = marks.orderBy(F.desc("published"), F.desc("batch_id")).limit(1).collect()
    if not newest:
        raise FileNotFoundError(f"nothing published under {target}")
    return spark.read.parquet(newest[0]["folder"])


def stream_append_sink(stream: DataFrame, target: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Append rows to the Parquet folder ``target`` exactly once (file sink + commit log)."""
    writer = (stream.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint)
              .option("path", target))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def first_of_each(stream: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The first row of every ``key`` over the whole life of a stream, however late another one comes.

    Of rows that arrive in one batch, the first by ``order`` counts; rows of later batches never replace
    it. The stream's state holds the keys alone and is kept for good, so with very many keys it
    belongs in the RocksDB state store. A task holds its share of one batch at a time, which
    the source bounds by files or bytes.
    """
    def keep_first(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import pyarrow.compute as pc

        rows = list(batches)
        if not rows:
            return
        table = pa.Table.from_batches(rows).sort_by([(c, "ascending") for c in [key, *order]]).combine_chunks()
        keys = table[key]
        new = pa.array([True] + [False] * (len(table) - 1)) if len(table) else pa.array([], pa.bool_())
        if len(table) > 1:
            changed = pc.fill_null(pc.not_equal(keys.slice(1), keys.slice(0, len(table) - 1)), False)
            new = pa.concat_arrays([pa.array([True]), *changed.chunks])
        yield from table.filter(new).to_batches()

    # Without a key, a row has nothing that could repeat it; such rows are not kept.
    keyed = stream.where(F.col(key).isNotNull()).repartition(key)
    return keyed.mapInArrow(keep_first, stream.schema).dropDuplicates([key])


# A task over a stream's state reports figures for every partition of the state, so what a batch sends to
# the driver grows with the square of their number. Each partition also costs a batch some fixed time.
STATE_PARTITIONS = 48


def state_conf(spark: SparkSession, conf: dict[str, str] | None = None) -> dict[str, str]:
    """Settings for a stream that keeps state: ``conf``, and at most ``STATE_PARTITIONS`` shuffle partitions.

    A number given in ``conf`` holds as it is. Spark keeps the number with the checkpoint, so a stream
    that was started with another one goes on with that.
    """
    key = "spark.sql.shuffle.partitions"
    return {key: str(min(int(spark.conf.get(key)), STATE_PARTITIONS)), **(conf or {})}


def run_stream(start: Callable[[], StreamingQuery], timeout_seconds: float | None = None,
               spark: SparkSession | None = None, small_files: bool = True,
               conf: dict[str, str] | None = None) -> None:
    """Start a query and wait for it to finish.

    With ``small_files`` many small arriving files are packed into each task while it
    runs; ``conf`` adds further SQL settings for the run (restored afterwards). The named jobs
    create their source under ``conf`` too, since Spark then lists the folder for the first time.
    """
    settings = {**(SMALL_FILE_SETTINGS if small_files else {}), **(conf or {})}
    if spark is None:
        run_to_end(start(), timeout_seconds)
        return
    with session_conf(spark, settings):
        run_to_end(start(), timeout_seconds)


def run_to_end(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait until an available-now query has processed everything, then re-raise its error."""
    finished = query.awaitTermination(timeout_seconds) if timeout_seconds else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"stream {query.id} did not finish in {timeout_seconds}s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# --- the named streaming jobs -------------------------------------------------------------

def station_temperature_stream(spark: SparkSession, folder: str, schema: StructType,
                               target: str, checkpoint: str,
                               max_files_per_trigger: int | None = None,
                               timeout_seconds: float | None = None,
                               max_file_age: str = ANY_AGE,
        conf: dict[str, str] | None = None,
        max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Running mean temperature and readings per station over arriving storm CSV files.

    Returns the last published snapshot.
    """
    with session_conf(spark, conf):
        readings = stream_csv_source(spark, folder, schema, max_files_per_trigger=max_files_per_trigger,
                                     empty_is_null=True, max_file_age=max_file_age,
                                     max_bytes_per_trigger=max_bytes_per_trigger)
    agg = stream_grouped_avg(readings, ["station_id"], "temperature",
                             avg_name="avg_temperature", count_name="n_readings")
    run_stream(lambda: stream_snapshot_sink(agg, target, checkpoint), timeout_seconds, spark,
               conf=state_conf(spark, conf))
    return latest_snapshot(spark, target).select("station_id", "avg_temperature", "n_readings")


def station_extremes_stream(spark: SparkSession, folder: str, schema: StructType,
                           target: str, checkpoint: str,
                           max_files_per_trigger: int | None = None,
                           timeout_seconds: float | None = None,
                           max_file_age: str = ANY_AGE,
                           conf: dict[str, str] | None = None,
                           max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Running lowest and highest temperature per station and observation day.

    Minimum and maximum do not change when a reading is delivered twice, so repeats
    need no deduplication state. Readings without a station are left out. Returns
    the newest published snapshot.
    """
    with session_conf(spark, conf):
        readings = stream_csv_source(spark, folder, schema, max_files_per_trigger=max_files_per_trigger,
                                     empty_is_null=True, max_file_age=max_file_age,
                                     max_bytes_per_trigger=max_bytes_per_trigger)
    extremes = (readings.where(F.col("station_id").isNotNull())
                .groupBy("station_id", "obs_date")
                .agg(F.min("temperature").alias("min_temperature"),
                     F.max("temperature").alias("max_temperature")))
    run_stream(lambda: stream_snapshot_sink(extremes, target, checkpoint), timeout_seconds, spark,
               conf=state_conf(spark, conf))
    return latest_snapshot(spark, target).select("station_id", "obs_date", "min_temperature",
                                                 "max_temperature")


def word_count_stream(spark: SparkSession, folder: str, target: str, checkpoint: str,
                      max_files_per_trigger: int | None = None,
                      timeout_seconds: float | None = None,
        conf: dict[str, str] | None = None,
        max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Running word counts over arriving text files; returns the last published snapshot."""
    with session_conf(spark, conf):
        lines = stream_text_source(spark, folder, max_files_per_trigger, max_bytes_per_trigger=max_bytes_per_trigger)
    counts = stream_word_count(lines)
    run_stream(lambda: stream_snapshot_sink(counts, target, checkpoint), timeout_seconds, spark,
               conf=state_conf(spark, conf))
    return latest_snapshot(spark, target)


def storm_ingest_stream(spark: SparkSession, folder: str, schema: StructType, target: str,
                        checkpoint: str, max_files_per_trigger: int | None = None,
                        timeout_seconds: float | None = None,
                        max_file_age: str = ANY_AGE,
        conf: dict[str, str] | None = None,
        max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Append arriving storm CSV files to a Parquet table exactly once; returns the table.

    An unquoted empty field is NULL and a quoted empty string stays empty.
    """
    with session_conf(spark, conf):
        readings = stream_csv_source(spark, folder, schema, max_files_per_trigger=max_files_per_trigger,
                                     empty_is_null=False, max_file_age=max_file_age,
                                     max_bytes_per_trigger=max_bytes_per_trigger)
    run_stream(lambda: stream_append_sink(readings, target, checkpoint), timeout_seconds, spark, conf=conf)
    return spark.read.parquet(target)


# Keeps stream state on the executors' disks and in the checkpoint instead of in memory.
ROCKSDB_STATE = {"spark.sql.streaming.stateStore.providerClass":
                 "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


def delivery_ingest_stream(spark: SparkSession, folder: str, schema: StructType, target: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, timeout_seconds: float | None = None,
                           conf: dict[str, str] | None = None,
                           max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Append each storm reading once, from its first delivery, to a Parquet table; returns the table.

    Deliveries arrive as CSV files in order of ``delivered_ts``. A reading may be delivered again in the same
    file or in any later one, also years later, and is then left out. Rows once
    written never change, and a restart from the checkpoint goes on where the last run stopped.
    """
    with session_conf(spark, conf):
        deliveries = stream_csv_source(spark, folder, schema, max_files_per_trigger=max_files_per_trigger,
                                       empty_is_null=False, max_bytes_per_trigger=max_bytes_per_trigger)
    first = first_of_each(deliveries, "reading_id", ["delivered_ts", "delivery_id"])
    run_stream(lambda: stream_append_sink(first, target, checkpoint), timeout_seconds, spark,
               conf=state_conf(spark, {**ROCKSDB_STATE, **(conf or {})}))
    return spark.read.parquet(target)


def topic_ingest_stream(spark: SparkSession, folder: str, target: str, checkpoint: str,
                        max_files_per_trigger: int | None = None,
                        timeout_seconds: float | None = None,
        conf: dict[str, str] | None = None,
        max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Append arriving topic-hit CSV files to a Parquet table exactly once; returns the table.

    Lines are parsed exactly as the batch topic jobs parse them: fields split on
    commas without quote handling and trimmed; header lines (first field 'id')
    give no row; an empty topic stays empty, a missing one is NULL; hits that are
    not an integer are NULL. ``file_name`` is the file's path relative to ``folder``.
    The files are read as lines and split here with the fixed schema: Spark's CSV
    reader would turn an unquoted empty field into NULL, and an empty topic must stay
    an empty string.
    """
    with session_conf(spark, conf):
        lines = stream_text_source(spark, folder, max_files_per_trigger, max_bytes_per_trigger=max_bytes_per_trigger)
    lines = lines.select(relative_file_path(folder).alias("file_name"), "value")
    parsed = parse_topic_lines(lines, keep=["file_name"])
    run_stream(lambda: stream_append_sink(parsed, target, checkpoint), timeout_seconds, spark, conf=conf)
    return spark.read.parquet(target).select("file_name", "user_id", "topic", "hits")
