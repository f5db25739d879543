"""Key/value table jobs over ``kv_records``: a text table after repeated loads.

They exercise the catalog: views and tables queried with SQL, tables created if
absent or failing when present, loads that append, and saves that replace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.cleaning import format_values, wrap_value
from quarry.plans.common import unique_table
from quarry.session import load, table_path
from quarry.sources.catalog import (
    source_records_range,
    table_create_columnar,
    table_create_text,
    table_load_append,
    table_save_overwrite,
)

KV_DDL = "key int, value string"


def kv_records(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "kv_records")


def kv_value_labels(spark: SparkSession, root: str, marker: str = "x") -> DataFrame:
    """Each row's value wrapped in a marker as a display label; keys unchanged."""
    return kv_records(spark, root).select("key", wrap_value("value", marker).alias("label"))


KV_VALUE_LABELS_SQL = """
SELECT key, 'x' || value || 'x' AS label FROM kv_records
"""


def kv_small_keys_formatted(spark: SparkSession, root: str, below: int = 10) -> DataFrame:
    """Rows with key below ``below``, ordered by key, rendered as 'key: K, value: V'."""
    rows = kv_records(spark, root).where(F.col("key") < F.lit(below))
    return (rows.select("key", format_values("key: %d, value: %s", "key", "value").alias("line"))
            .orderBy("key"))


KV_SMALL_KEYS_FORMATTED_SQL = """
SELECT key, 'key: ' || key || ', value: ' || value AS line FROM kv_records
WHERE key < 10 ORDER BY key
"""


def register_parquet_table(spark: SparkSession, name: str, path: str) -> str:
    """Register existing Parquet files as a catalog table without copying them."""
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    return name


def kv_generated_join(spark: SparkSession, root: str, lo: int = 1, hi: int = 100) -> DataFrame:
    """Generated records (keys ``lo``..``hi``) joined to the stored table through SQL.

    Spark knows the size of the generated side. A short range is broadcast, so that the stored
    table is not shuffled; a long one is joined like any other table.
    """
    view = unique_table("generated")
    table = register_parquet_table(spark, unique_table("kv_stored"), table_path(root, "kv_records"))
    source_records_range(spark, lo, hi).createOrReplaceTempView(view)
    return spark.sql(f"""
        SELECT g.key AS key, g.value AS gen_value, t.value AS kv_value
        FROM {view} g JOIN {table} t ON g.key = t.key
    """)


KV_GENERATED_JOIN_SQL = """
SELECT t.key AS key, 'val_' || g.k AS gen_value, t.value AS kv_value
FROM range(1, 101) AS g(k) JOIN kv_records t ON t.key = g.k
"""


#: Replaced by every run that names no other table.
MANAGED_TABLE = "kv_records_current"


def kv_save_columnar_tables(spark: SparkSession, root: str, parquet_table: str | None = None,
                            orc_table: str | None = None,
                            managed_table: str | None = None) -> DataFrame:
    """Create a Parquet and an ORC table (failing if present), replace a managed table
    with the key/value rows, and return that table read back by name."""
    parquet_table = parquet_table or unique_table("kv_parquet")
    orc_table = orc_table or unique_table("kv_orc")
    managed_table = managed_table or MANAGED_TABLE
    table_create_columnar(spark, parquet_table, KV_DDL, "parquet")
    table_create_columnar(spark, orc_table, KV_DDL, "orc")
    return table_save_overwrite(kv_records(spark, root).select("key", "value"), managed_table)


KV_SAVE_COLUMNAR_TABLES_SQL = """
SELECT key, value FROM kv_records
"""


def load_kv_text(spark: SparkSession, table: str, staged_path: str) -> DataFrame:
    """Create the key/value text table if absent, append the Ctrl-A file, count through SQL."""
    table_create_text(spark, table, KV_DDL, sep="\u0001")
    table_load_append(spark, table, staged_path, sep="\u0001")
    return spark.sql(f"SELECT COUNT(*) AS n FROM {table}")

