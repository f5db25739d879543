"""Row counts of whole loads, over tables of any schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType


def _comparable(df: DataFrame) -> DataFrame:
    """Maps cannot be grouped by; as sorted entries they can."""
    return df.select(*[F.array_sort(F.map_entries(F.col(f"`{f.name}`"))).alias(f.name)
                       if isinstance(f.dataType, MapType) else F.col(f"`{f.name}`") for f in df.schema.fields])


def _table_counts(name: str, df: DataFrame) -> DataFrame:
    df = _comparable(df).toDF(*[f"c{i}" for i in range(len(df.columns))])
    nulls = reduce(Column.__add__, [F.col(c).isNull().cast("long") for c in df.columns])
    different = df.groupBy(*df.columns).agg(F.count("*").alias("rows"))
    none = F.lit(0).cast("long")
    return different.agg(F.coalesce(F.sum("rows"), none).alias("n_rows"), F.count("*").alias("n_distinct_rows"),
                         F.coalesce(F.sum(F.col("rows") * nulls), none).alias("n_nulls")).select(
        F.lit(name).alias("table_name"), "n_rows", "n_distinct_rows", "n_nulls")


def load_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: all rows, rows left without exact repeats, and NULL values over all columns.

    Rows repeat when they are equal in every column, NULLs being equal to each other; text is compared as it
    stands. An empty table has a row of zeros. Each table is read once: equal rows are counted together, and all three
    figures come from these counts.
    """
    return reduce(DataFrame.union, [_table_counts(name, df) for name, df in tables.items()])
