"""Catalog tables and views: create, load, replace, read by name, query with SQL.

Tables are Spark data-source tables (``USING csv``, ``USING parquet``, ``USING orc``),
which work with or without Hive support in the session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table or view by name."""
    return spark.table(name)


def source_records_range(spark: SparkSession, lo: int, hi: int, value_prefix: str = "val_",
                         num_partitions: int | None = None) -> DataFrame:
    """Generated records ``(key int, value string)`` for keys ``lo`` to ``hi`` inclusive.

    ``spark.range`` generates the keys inside the tasks, so nothing passes
    through the driver however large the range.
    """
    rng = spark.range(lo, hi + 1, 1, num_partitions)
    return rng.selectExpr("CAST(id AS INT) AS key", f"concat('{value_prefix}', id) AS value")


def table_create_text(spark: SparkSession, name: str, schema_ddl: str,
                      sep: str = "\u0001") -> None:
    """Create a delimited-text table if it does not exist yet (a no-op when it does).

    The text is plain delimited lines, not CSV: quotes are ordinary characters.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING csv "
        f"OPTIONS (sep '{_sql_char(sep)}', quote '\\u0000', escape '\\u0000', "
        f"ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false')")


def table_create_columnar(spark: SparkSession, name: str, schema_ddl: str,
                          fmt: str = "parquet") -> None:
    """Create a Parquet or ORC table; fails when a table of that name exists."""
    if fmt not in ("parquet", "orc"):
        raise ValueError(f"unsupported format {fmt!r}")
    spark.sql(f"CREATE TABLE {name} ({schema_ddl}) USING {fmt}")


def table_load_append(spark: SparkSession, name: str, path: str, sep: str = "\u0001") -> None:
    """Append a delimited file to table ``name``; loads never replace, so reruns add rows.

    Fields are split on ``sep`` only (quotes are ordinary characters); a field that
    does not parse as its column's type becomes NULL.
    """
    schema = spark.table(name).schema
    rows = (spark.read.schema(schema).option("mode", "PERMISSIVE").option("header", "false")
            .option("sep", sep).option("quote", "\u0000").option("escape", "\u0000")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(path))
    rows.write.insertInto(name, overwrite=False)


def table_save_overwrite(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Replace the table ``name`` with ``df``'s rows and return the table read back by name.

    With ``path`` the table's files live there (an external table in a shared
    folder); otherwise in the session's warehouse.
    """
    writer = df.write.mode("overwrite").format("parquet")
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def view_temp_sql(spark: SparkSession, views: dict[str, DataFrame], sql: str) -> DataFrame:
    """Register ``views`` as session views and run ``sql`` over them."""
    for view_name, frame in views.items():
        frame.createOrReplaceTempView(view_name)
    return spark.sql(sql)


def view_global_temp(df: DataFrame, name: str) -> str:
    """Publish ``df`` as an application-wide view; returns the qualified name to read."""
    df.createOrReplaceGlobalTempView(name)
    db = df.sparkSession.conf.get("spark.sql.globalTempDatabase", "global_temp")
    return f"{db}.{name}"


def _sql_char(sep: str) -> str:
    if len(sep) == 1 and (ord(sep) < 32 or sep == "'"):
        return f"\\u{ord(sep):04x}"
    return sep
