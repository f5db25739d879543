"""Sorting, top-k and ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_by_key(df: DataFrame, col: str, ascending: bool = True) -> DataFrame:
    """Global sort by one column (a range-partitioned sort across tasks)."""
    return df.orderBy(F.col(col).asc() if ascending else F.col(col).desc())


def sort_multi_column(df: DataFrame, cols: list[Column | str]) -> DataFrame:
    """Global sort by several columns, as given (use typed columns, not text)."""
    return df.orderBy(*cols)


def limit_top_k(df: DataFrame, k: int, order_by: list[Column]) -> DataFrame:
    """The first ``k`` rows of an ordering.

    Planned as ``TakeOrderedAndProject``: each task keeps only its own best ``k``
    rows, so the final merge sees ``k`` rows per task rather than the table.
    """
    return df.orderBy(*order_by).limit(k)


def top_k_ranked(df: DataFrame, k: int, order_by: list[Column], rank_name: str = "rank") -> DataFrame:
    """Top ``k`` rows with their position 1..k in the ordering.

    The limit is applied first, so the numbering window only ever sees ``k`` rows.
    """
    top = limit_top_k(df, k, order_by)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order_by)).cast("int"))
