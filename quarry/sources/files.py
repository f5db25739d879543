"""File sources: text, delimited text, CSV and JSON lines.

All readers return DataFrames; none collects data. Typed reads take an explicit
schema so the job does not pay for an inference pass over the data, except where
inference is the point (``scan_csv_header`` with ``infer=True``).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    StringType,
    IntegerType,
    LongType,
    ShortType,
    StructField,
    StructType,
)


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at or below ``path``: column ``value``. Only line feeds end a line."""
    return spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)


def hidden_files(spark: SparkSession, root: str) -> list[str]:
    """Paths below ``root`` that Spark's readers leave out for their names and that hold something.

    These are files and folders whose names begin with a dot or an underscore. Only they are listed on the
    driver, one level of folders after the other. Empty files, such as the marks of finished jobs, don't count.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path
    system = path(root).getFileSystem(spark._jsc.hadoopConfiguration())
    level, found = re.sub(r"([\[\]{}*?\\])", r"\\\1", root.rstrip("/")), []
    while len(system.globStatus(path(level + "/*")) or []):
        for status in system.globStatus(path(level + "/[_.]*")) or []:
            if status.isDirectory() or status.getLen() > 0:
                found.append(status.getPath().toString())
        level += "/*"
    return found


def scan_text_glob(spark: SparkSession, root: str, pattern: str = "*",
                   recursive: bool = True) -> DataFrame:
    """Every line of every file under ``root``, with the file's path relative to ``root``.

    Columns ``file_name`` and ``value``. The file comes from the hidden ``_metadata``
    column of the file source, so no per-file job is run. Spark cannot read files whose names begin
    with a dot or an underscore; if there are any with content, this fails and names them.
    """
    if skipped := hidden_files(spark, root):
        raise ValueError(f"{len(skipped)} files or folders cannot be read for their names: {', '.join(skipped[:20])}")
    reader = spark.read.option("pathGlobFilter", pattern).option("lineSep", "\n")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    lines = reader.text(root)
    return lines.select(relative_file_path(root).alias("file_name"), F.col("value"))


def relative_file_path(root: str) -> Column:
    """The path of a row's source file relative to ``root``, as plain text.

    The file source reports paths as URIs (``file:/...``, ``hdfs://.../...``) with
    characters such as spaces percent-encoded; they are decoded (a literal ``+``
    stays a plus) and cut after the root folder.
    """
    encoded = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    path = F.url_decode(encoded)
    return F.substring_index(path, root.rstrip("/") + "/", -1)


def scan_delimited_typed(spark: SparkSession, path: str, schema: StructType | str,
                         sep: str = ",", header: bool = False) -> DataFrame:
    """Delimited text read by position with a fixed schema; a bad number fails the job.

    ``FAILFAST`` turns any field that does not parse as its declared type into an
    error, while an empty field stays NULL.
    """
    return (spark.read.schema(schema)
            .option("mode", "FAILFAST")
            .option("header", str(header).lower())
            .option("sep", sep)
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(path))


def scan_multichar_delimited(spark: SparkSession, path: str, schema: StructType,
                             sep: str = "    ", timestamp_format: str | None = None) -> DataFrame:
    """Text whose fields are separated by a multi-character separator, cast to ``schema``.

    Fields are taken by position and cast to their declared types; an empty field
    is NULL. Numbers, dates and timestamps hold no whitespace, so whitespace next
    to a separator belongs to the neighbouring string field: one regular
    expression built from the schema matches the whole line, and a padded string
    such as ``' N '`` keeps its spaces. When two string fields are separated only
    by empty fields the split is ambiguous; it is then resolved by taking padding
    to be symmetric where that parses, else by giving extra spaces to the later
    string. A line that does not match fails the job.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    quoted_sep = "\\Q" + sep + "\\E"
    groups, refs, at = [], [], 1
    for i, f in enumerate(schema.fields):
        if isinstance(f.dataType, StringType):
            # Padding is taken to be symmetric first (as many spaces after the text as
            # before it); failing that, the shortest match that lets the line parse.
            groups.append(f"((?<pad{i}> *)(?:[^ ](?:.*?[^ ])?)?\\k<pad{i}>|.*?)")
            refs.append(f"${at}")
            at += 2
        else:
            groups.append("(\\S*)")
            refs.append(f"${at}")
            at += 1
    pattern = "(?s)\\A" + quoted_sep.join(groups) + "\\z"
    # One regex pass per line rewrites the fields behind a match marker, joined by a
    # control character that the text does not hold; a plain split then takes them apart.
    rewritten = F.regexp_replace(F.col("value"), pattern, _MATCHED + _FIELD_SEP.join(refs))
    # Each step is its own projection, so the regex and the split run once per line
    # (a non-trivial expression used several times is not copied into the next step).
    stage = lines.select(rewritten.alias("__line"))
    stage = stage.select(F.when(F.startswith("__line", F.lit(_MATCHED)),
                                F.split(F.substring("__line", 2, 1 << 30), _FIELD_SEP, -1))
                         .otherwise(F.raise_error(F.concat(F.lit("line does not fit the schema: "), "__line")))
                         .alias("__parts"))
    cols = []
    for i, field in enumerate(schema.fields):
        raw = F.get(F.col("__parts"), i)
        raw = F.when(raw != F.lit(""), raw)
        cols.append(_cast_text(raw, field.dataType, timestamp_format).alias(field.name))
    return stage.select(*cols)


# Marker and field separator of the rewritten line (control characters absent from text).
_MATCHED = "\u0002"
_FIELD_SEP = "\u0001"


def _cast_text(raw, dtype: DataType, timestamp_format: str | None):
    name = dtype.typeName()
    if name == "timestamp_ntz":
        fmt = timestamp_format or "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
        return F.to_timestamp_ntz(raw, F.lit(fmt))
    if name == "date":
        return F.to_date(raw, "yyyy-MM-dd")
    if name == "string":
        return raw
    return raw.cast(dtype)


def scan_csv_header(spark: SparkSession, path: str, infer: bool = True,
                    schema: StructType | str | None = None,
                    widen_integers: bool = False) -> DataFrame:
    """CSV with a header line: names from the header, types inferred or given.

    ``widen_integers`` turns inferred small integer columns into ``bigint`` so the
    type of an id column does not depend on how large the ids happen to be.
    """
    reader = (spark.read.option("header", "true")
              .option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false"))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", str(infer).lower())
    df = reader.csv(path)
    if widen_integers:
        df = df.select(*[
            F.col(f.name).cast(LongType()).alias(f.name)
            if isinstance(f.dataType, (IntegerType, ShortType)) else F.col(f.name)
            for f in df.schema.fields])
    return df


def scan_csv_permissive(spark: SparkSession, path: str, schema: StructType | str,
                        header: bool = True, sep: str = ",") -> DataFrame:
    """CSV read with a typed schema where unparsable values become NULL, not errors."""
    return (spark.read.schema(schema)
            .option("mode", "PERMISSIVE")
            .option("header", str(header).lower())
            .option("sep", sep)
            .csv(path))


# Read with this as the NULL marker, an unquoted empty field is NULL while a quoted
# empty field ("") stays an empty string -- the way Spark's CSV writer tells them apart.
_CSV_NULL_MARKER = "\u0000"


def read_csv_exact(spark: SparkSession, path: str, schema: StructType | str, header: bool = False,
                   sep: str = ",") -> DataFrame:
    """Read CSV written by Spark back exactly: spaces kept, NULL and empty text kept apart."""
    return (spark.read.schema(schema)
            .option("header", str(header).lower())
            .option("sep", sep)
            .option("nullValue", _CSV_NULL_MARKER)
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(path))


def scan_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON lines; the schema is inferred when none is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def schema_of(*pairs: tuple[str, DataType]) -> StructType:
    """A nullable schema from (name, type) pairs."""
    return StructType([StructField(n, t, True) for n, t in pairs])
