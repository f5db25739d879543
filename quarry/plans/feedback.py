"""Customer feedback jobs over ``feedback_lines``: ``name|date|rating`` lines.

The date field is accepted in four shapes only; the routing job splits lines on
that test and writes both sides in one distributed pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.functions.dates import date_from_text, feedback_date_text, month_key
from quarry.functions.numbers import parse_integer
from quarry.functions.text import split_literal, trim_control
from quarry.operators.cleaning import cast_fields, route_by_date_format, split_fields
from quarry.plans.common import output_path
from quarry.session import load

ROUTED_SCHEMA = "line_id bigint, name string, date_text string, rating string, is_valid boolean"


def split_feedback(lines: DataFrame) -> DataFrame:
    """Fields of each line: name, trimmed date text and rating text (NULL when missing)."""
    parts = split_literal(F.col("value"), "|")
    return lines.select("line_id",
                        F.get(parts, 0).alias("name"),
                        trim_control(F.get(parts, 1)).alias("date_text"),
                        F.get(parts, 2).alias("rating"))


FEEDBACK_RECORD_SCHEMA = "line_id bigint, name string, date_text string, rating int"


def feedback_records(spark: SparkSession, root: str) -> DataFrame:
    """Each feedback line as typed fields: name, date text and rating (NULL unless a number).

    Fields are split on the literal '|' and trimmed of spaces, then cast leniently
    to the record schema.
    """
    lines = load(spark, root, "feedback_lines")
    named = split_fields(lines, "value", "|", ["name", "date_text", "rating"], trim=True,
                         keep=["line_id"])
    return cast_fields(named, StructType.fromDDL(FEEDBACK_RECORD_SCHEMA), strict=False)


FEEDBACK_RECORDS_SQL = """
WITH f AS (SELECT line_id, list_transform(string_split(value, '|'), lambda x: trim(x)) AS p
           FROM feedback_lines)
SELECT line_id, p[1] AS name, CASE WHEN len(p) >= 2 THEN p[2] END AS date_text,
       CASE WHEN len(p) >= 3 THEN TRY_CAST(p[3] AS INTEGER) END AS rating
FROM f
"""


def route_feedback(lines: DataFrame) -> DataFrame:
    """Each line with ``is_valid``: whether its date has one of the four accepted shapes."""
    return route_by_date_format(split_feedback(lines), F.col("date_text"))


def feedback_date_routing(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Route feedback lines by date shape and write valid and invalid lines apart.

    One write partitioned on ``is_valid`` puts the two sides in two folders
    (``is_valid=true`` and ``is_valid=false``); the result is both read back.
    """
    out_path = out_path or output_path(spark, "feedback_routing")
    routed = route_feedback(load(spark, root, "feedback_lines"))
    routed.write.partitionBy("is_valid").parquet(out_path)
    return spark.read.schema(ROUTED_SCHEMA).parquet(out_path).select(
        "line_id", "name", "date_text", "rating", "is_valid")


FEEDBACK_DATE_ROUTING_SQL = f"""
WITH f AS (
  SELECT line_id, string_split(value, '|') AS parts FROM feedback_lines)
, t AS (
  SELECT line_id, parts[1] AS name,
         CASE WHEN len(parts) >= 2
              THEN regexp_replace(parts[2], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') END AS date_text,
         CASE WHEN len(parts) >= 3 THEN parts[3] END AS rating
  FROM f)
SELECT line_id, name, date_text, rating,
       COALESCE(regexp_full_match(date_text, '[0-9]+\\s[A-Za-z0-9_]{{3}},\\s[0-9]{{4}}')
             OR regexp_full_match(date_text, '[A-Za-z0-9_]{{3}}\\s[0-9]+,\\s[0-9]{{4}}')
             OR regexp_full_match(date_text, '[0-9]+/[0-9]+/[0-9]{{4}}')
             OR regexp_full_match(date_text, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}'), false) AS is_valid
FROM t
"""


def feedback_rating_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating per month over lines with a real date in an accepted shape and a 1-5 rating.

    Lines failing either test get a NULL month and rating, so their group counts no
    rating and is dropped after the aggregate. (Filtering on the parsed date, or on
    the month key, would let Catalyst copy the whole date expression into a pushed
    down filter and evaluate it twice per row.)
    """
    fields = split_feedback(load(spark, root, "feedback_lines"))
    # The regex runs in its own projection; the date is then built from its parts.
    parts = fields.select(feedback_date_text(F.col("date_text")).alias("rewritten"),
                          parse_integer(trim_control(F.col("rating"))).alias("rating"))
    rated = parts.select(date_from_text(F.col("rewritten")).alias("day"), "rating")
    valid = F.col("day").isNotNull() & F.col("rating").between(1, 5)
    keyed = rated.select(F.when(valid, month_key("day")).alias("month"),
                         F.when(valid, F.col("rating")).alias("rating"))
    return (keyed.groupBy("month")
            .agg(F.count("rating").alias("n"), F.avg("rating").alias("avg_rating"))
            .where(F.col("n") > 0))


FEEDBACK_RATING_BY_MONTH_SQL = r"""
WITH f AS (SELECT string_split(value, '|') AS parts FROM feedback_lines),
t AS (SELECT CASE WHEN len(parts) >= 2
                  THEN regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS d,
             CASE WHEN len(parts) >= 3 THEN trim(parts[3]) END AS r
      FROM f),
p AS (
  SELECT CASE
    WHEN regexp_full_match(d, '([0-9]+)\s([A-Za-z0-9_]{3}),\s([0-9]{4})') THEN
      try(make_date(CAST(regexp_extract(d, '([0-9]+)\s([A-Za-z0-9_]{3}),\s([0-9]{4})', 3) AS INTEGER),
           list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                         lower(regexp_extract(d, '([0-9]+)\s([A-Za-z0-9_]{3}),\s([0-9]{4})', 2)))::INTEGER,
           TRY_CAST(regexp_extract(d, '([0-9]+)\s([A-Za-z0-9_]{3}),\s([0-9]{4})', 1) AS INTEGER)))
    WHEN regexp_full_match(d, '([A-Za-z0-9_]{3})\s([0-9]+),\s([0-9]{4})') THEN
      try(make_date(CAST(regexp_extract(d, '([A-Za-z0-9_]{3})\s([0-9]+),\s([0-9]{4})', 3) AS INTEGER),
           list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                         lower(regexp_extract(d, '([A-Za-z0-9_]{3})\s([0-9]+),\s([0-9]{4})', 1)))::INTEGER,
           TRY_CAST(regexp_extract(d, '([A-Za-z0-9_]{3})\s([0-9]+),\s([0-9]{4})', 2) AS INTEGER)))
    WHEN regexp_full_match(d, '([0-9]+)/([0-9]+)/([0-9]{4})') THEN
      try(make_date(CAST(regexp_extract(d, '([0-9]+)/([0-9]+)/([0-9]{4})', 3) AS INTEGER),
           TRY_CAST(regexp_extract(d, '([0-9]+)/([0-9]+)/([0-9]{4})', 2) AS INTEGER),
           TRY_CAST(regexp_extract(d, '([0-9]+)/([0-9]+)/([0-9]{4})', 1) AS INTEGER)))
    WHEN regexp_full_match(d, '([0-9]{2})-([0-9]{2})-([0-9]{4})') THEN
      try(make_date(CAST(regexp_extract(d, '([0-9]{2})-([0-9]{2})-([0-9]{4})', 3) AS INTEGER),
           CAST(regexp_extract(d, '([0-9]{2})-([0-9]{2})-([0-9]{4})', 1) AS INTEGER),
           CAST(regexp_extract(d, '([0-9]{2})-([0-9]{2})-([0-9]{4})', 2) AS INTEGER)))
    END AS day,
    CASE WHEN regexp_full_match(r, '[+-]?[0-9]+') THEN TRY_CAST(r AS INTEGER) END AS rating
  FROM t)
SELECT strftime(day, '%Y-%m') AS month, COUNT(*) AS n, AVG(rating) AS avg_rating
FROM p WHERE day IS NOT NULL AND rating BETWEEN 1 AND 5 GROUP BY 1
"""
