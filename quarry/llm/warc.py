"""Web archives: writing pages as WARC records, and reading archives in parallel.

A WARC file has no index, and its record marker may also occur inside a payload. Spark splits the
files at every marker, so that tasks can work anywhere in a file. From its header, each piece
tells where the next record would begin if the piece were one. These links form chains; those
that begin at the start of a file hold its true records, and pointer jumping along the links
finds them. A piece that no chain from the start reaches belongs to the payload before it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import on_workers, shared_path, stored

MARKER = "WARC/1.0\r\n"
#: Payloads of at least this many bytes are stored once.
SHARED_BYTES = 100
#: Every archive file starts anew after so many records.
FILE_RECORDS = 20_000


def _field(name: str, value: Column) -> Column:
    return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html") -> None:
    """Write one record per page into uncompressed WARC files under ``path``.

    Of pages with equal payloads of at least 100 bytes, the one with the least id becomes a
    ``response`` record and the others are ``revisit`` records without payload that refer to
    it. Smaller payloads are always responses. Null payloads are empty.
    """
    payload = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.regexp_replace(url_col, r"[\r\n]", "").alias("url"),
                        payload.alias("payload"), F.octet_length(payload).alias("bytes"),
                        F.sha2(payload.cast("binary"), 256).alias("digest"))
    keyed = rows.where(F.col("bytes") >= SHARED_BYTES).select("page_id", "digest")
    first = keyed.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = stored(keyed.join(first, "digest").where("page_id > refers_to").select("page_id", "refers_to"), "revisits")
    rows = rows.join(revisits, "page_id", "left")
    again = F.col("refers_to").isNotNull()
    record = F.concat(
        F.lit(MARKER), F.when(again, "WARC-Type: revisit\r\n").otherwise("WARC-Type: response\r\n"),
        F.lit("WARC-Record-ID: <urn:page:"), F.col("page_id").cast("string"), F.lit(">\r\n"),
        _field("WARC-Target-URI", F.col("url")),
        F.lit("WARC-Date: 1970-01-01T00:00:00Z\r\n"),
        F.lit("WARC-Payload-Digest: sha256:"), F.col("digest"), F.lit("\r\n"),
        F.lit("WARC-Payload-Length: "), F.col("bytes").cast("string"), F.lit("\r\n"),
        _field("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
        F.lit("Content-Type: text/html\r\nContent-Length: "), F.when(again, "0").otherwise(F.col("bytes").cast("string")),
        F.lit("\r\n\r\n"), F.when(again, "").otherwise(F.col("payload")), F.lit("\r\n\r"))
    record_rows = rows.select(record.alias("value"))
    record_rows.write.option("lineSep", "\n").option("maxRecordsPerFile", FILE_RECORDS).text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The files' content after each marker, with the file's block that it was read from."""
    return spark.read.option("lineSep", MARKER).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.col("value").cast("binary").alias("piece"))


def _header(piece: bytes) -> tuple[dict[str, str], int]:
    """Header fields by lower-case name, and where the payload begins; nothing if it isn't a header."""
    end = piece.find(b"\r\n\r\n")
    fields = {}
    for line in piece[:max(end, 0)].decode("utf-8", "replace").split("\r\n"):
        name, colon, value = line.partition(":")
        if not colon:
            return {}, 0
        fields[name.lower()] = value.strip()
    return fields, end + 4


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per piece: its place within its block, its size, and what it would be as a record."""
    at, place = None, 0
    for batch in batches:
        rows = []
        for file, block, piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (file, block) != at:
                at, place = (file, block), 0
            fields, begin = _header(piece)
            length = fields.get("content-length", "")
            length = int(length) if length.isascii() and length.isdigit() else -1
            whole = 0 <= length <= len(piece) - begin
            payload = piece[begin:begin + length] if whole else b""
            rows.append((file, block, place, len(piece), begin + length + 4 if length >= 0 else -1, whole,
                         fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-refers-to"),
                         fields.get("warc-payload-digest"), int(fields.get("warc-payload-length") or 0)
                         if fields.get("warc-payload-length", "0").isdigit() else 0,
                         length, hashlib.sha256(payload).hexdigest() if whole else None))
            place += len(piece) + len(MARKER)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _CANDIDATE.types, strict=True)], schema=_CANDIDATE)


_CANDIDATE = pa.schema([
    ("file", pa.string()), ("block", pa.int64()), ("place", pa.int64()), ("size", pa.int64()), ("record_size", pa.int64()),
    ("whole", pa.bool_()), ("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
    ("stated_digest", pa.string()), ("stated_bytes", pa.int64()), ("content_bytes", pa.int64()), ("digest", pa.string())])
_CANDIDATE_SQL = ("file string, block long, place long, size long, record_size long, whole boolean, record_id string, "
                  "record_type string, refers_to string, stated_digest string, stated_bytes long, content_bytes long, "
                  "digest string")


def reachable(offset: np.ndarray, successor: np.ndarray, start: int) -> np.ndarray:
    """Which of the sorted offsets a chain of successors from ``start`` visits, by pointer jumping."""
    n = len(offset)
    jump = np.searchsorted(offset, successor)
    jump = np.where((jump < n) & (offset[np.minimum(jump, n - 1)] == successor), jump, n)
    jump = np.append(jump, n)
    seen = np.append(offset == start, False)
    while True:
        more = seen.copy()
        more[jump[seen]] = True
        more[n] = False
        if (jump == n).all():
            return more[:n]
        seen, jump = more, jump[jump]


def _chain(rows: pd.DataFrame) -> pd.DataFrame:
    """The true records of one file, from the index rows of its pieces.

    Further pieces of records that are not whole follow, with the ``offset`` of their record.
    """
    rows = rows.sort_values(["block", "place"], ignore_index=True)
    # A piece follows its marker; the first one of a file, before any marker, is empty.
    begin = np.concatenate([[0], np.cumsum(rows["size"].to_numpy() + len(MARKER))[:-1]])
    size = rows["record_size"].to_numpy()
    kept = reachable(begin, np.where(size >= 0, begin + size + len(MARKER), -1), len(MARKER))
    record = np.maximum.accumulate(np.where(kept, np.arange(len(rows)), -1))
    inside = (record >= 0) & ~rows["whole"].to_numpy()[record] & (begin < begin[record] + size[record])
    rows["is_record"] = kept
    rows["offset"] = begin[record]
    return rows[kept | inside].drop(columns=["size", "record_size"])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per true record: its header fields, and length and SHA-256 of its payload.

    Columns: ``page_id``, ``record_type``, ``refers_to`` (a page id), ``payload_bytes`` and
    ``payload_digest``. For a revisit, the last two are the ones stated for the original.
    """
    pieces = on_workers(_pieces(spark, path))
    index = stored(pieces.mapInArrow(_candidates, _CANDIDATE_SQL), "warc-index")
    # Index rows are small, and a file has a bounded number of records.
    chained = stored(index.groupBy("file").applyInPandas(
        _chain, "file string, block long, place long, whole boolean, record_id string, record_type string, "
                "refers_to string, stated_digest string, stated_bytes long, content_bytes long, digest string, "
                "is_record boolean, offset long"), "warc-records")
    records = chained.where("is_record")
    broken = records.where("not whole AND content_bytes >= 0").select("file", "offset", "content_bytes")
    if not broken.isEmpty():
        parts = chained.select("file", "block", "place", "offset").join(broken, ["file", "offset"])
        records = records.join(_joined(pieces, parts), ["file", "offset"], "left").withColumn(
            "digest", F.coalesce("digest", "joined"))
    page = F.regexp_extract(F.col("record_id"), r"(-?\d+)>$", 1).cast("long")
    revisit = F.col("record_type") == "revisit"
    return records.select(
        page.alias("page_id"), F.when(revisit, F.col("stated_bytes")).otherwise(F.col("content_bytes")).alias("payload_bytes"),
        F.when(revisit, F.regexp_replace("stated_digest", "^sha256:", "")).otherwise(F.col("digest")).alias("payload_digest"),
        "record_type", F.regexp_extract("refers_to", r"(-?\d+)>$", 1).try_cast("long").alias("refers_to"))


def _joined(pieces: DataFrame, parts: DataFrame) -> DataFrame:
    """Digests of payloads that hold markers, from all their pieces: ``parts`` names each piece's record."""
    placed = pieces.mapInArrow(_placed, "file string, block long, place long, piece binary")
    return placed.join(parts, ["file", "block", "place"]).groupBy("file", "offset").applyInPandas(
        _digest, "file string, offset long, joined string")


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    at, place = None, 0
    for batch in batches:
        places = []
        for file, block, size in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                     [len(p) for p in batch.column(2).to_pylist()], strict=True):
            if (file, block) != at:
                at, place = (file, block), 0
            places.append(place)
            place += size + len(MARKER)
        yield pa.record_batch({"file": batch.column(0), "block": batch.column(1), "place": pa.array(places, pa.int64()),
                               "piece": batch.column(2)})


def _digest(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["block", "place"])
    data = MARKER.encode().join(rows["piece"])
    begin = data.find(b"\r\n\r\n") + 4
    payload = data[begin:begin + int(rows["content_bytes"].iloc[0])]
    return pd.DataFrame({"file": rows["file"].iloc[:1], "offset": rows["offset"].iloc[:1],
                         "joined": [hashlib.sha256(payload).hexdigest()]})


def archive_pages(pages: DataFrame, path: str | None = None, **columns: str) -> DataFrame:
    """Write pages to archives under ``path`` (a new shared folder by default) and read them back.

    One row per page, see ``read_archive``. Null and empty payloads are responses of 0 bytes. Ids
    must be unique and not null. An empty table gives an empty result. Other columns are ignored.
    """
    spark = pages.sparkSession
    path = path or shared_path(spark, "warc")
    write_archive(pages, path, **columns)
    return read_archive(spark, path)
