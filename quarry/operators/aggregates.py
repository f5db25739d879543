"""Keyed and global aggregates.

Built-in aggregate functions are planned as a partial aggregate before the shuffle
and a final one after it, so a key holding a third of all rows still reaches the
shuffle as one partial row per task. Collecting operators (lists, sets, text)
produce one value per key that grows with that key's rows; use them only where the
collected value is the wanted result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum_double(c: Column | str, precision: int = 28, scale: int = 2) -> Column:
    """Sum money exactly as DECIMAL(precision, scale), returned as a double.

    Summing doubles makes the result depend on the order in which partial sums
    meet, i.e. on partitioning; a decimal sum of values in whole cents does not.
    The sum itself widens by ten digits, so it cannot overflow in practice.
    """
    return F.sum(_c(c).cast(f"decimal({precision},{scale})")).cast("double")


def count_rows(df: DataFrame) -> DataFrame:
    """One row with the row count ``n``."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def count_by_key(df: DataFrame, keys: list[str], name: str = "n") -> DataFrame:
    """Rows per key; NULL is a key of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_by_value(df: DataFrame, name: str = "n") -> DataFrame:
    """Frequency of each distinct row."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))


def sum_by_key(df: DataFrame, keys: list[str], col: str, name: str = "total") -> DataFrame:
    """Sum of ``col`` per key, NULL when the key has no non-NULL value."""
    return df.groupBy(*keys).agg(F.sum(col).alias(name))


def count_sum_by_keys(df: DataFrame, keys: list[str], col: str, count_name: str = "n",
                      sum_name: str = "total") -> DataFrame:
    """Row count and sum of ``col`` per composite key, in one pass."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name), F.sum(col).alias(sum_name))


def avg_by_key(df: DataFrame, keys: list[str], col: str) -> DataFrame:
    """The state of an average exposed: count and sum of non-NULL values, and their mean."""
    return (df.groupBy(*keys)
            .agg(F.count(col).alias("n"), F.sum(col).alias("total"))
            .withColumn("mean", F.try_divide(F.col("total").cast("double"), F.col("n"))))


def avg_filtered_ranked(df: DataFrame, key: str, col: str, below: float,
                        key_name: str | None = None, avg_name: str = "avg_value") -> DataFrame:
    """Keep rows with ``col < below``, average ``col`` per key, rank by that average.

    Ordered by the average descending, then the key ascending with NULL last.
    The filter is a plain comparison, so it is pushed into the scan.
    """
    key_name = key_name or key
    return (df.where(F.col(col) < F.lit(below))
            .groupBy(F.col(key).alias(key_name))
            .agg(F.avg(col).alias(avg_name))
            .orderBy(F.desc(avg_name), F.asc_nulls_last(key_name)))


def avg_for_year(df: DataFrame, date_col: Column | str, year: int, cols: list[str],
                 prefix: str = "avg_") -> DataFrame:
    """One row of means of ``cols`` over the rows dated in ``year``; NULLs are skipped."""
    return (df.where(F.year(_c(date_col)) == F.lit(year))
            .agg(*[F.avg(c).alias(f"{prefix}{c}") for c in cols]))


def collect_list_by_key(df: DataFrame, key: str, col: Column | str, name: str = "values",
                        order_by: Column | str | None = None) -> DataFrame:
    """All values per key, duplicates kept, in a fixed order.

    Without ``order_by`` the values are sorted; with it they follow that column.
    NULL values are skipped.
    """
    val = _c(col)
    if order_by is None:
        items = F.sort_array(F.collect_list(val))
    else:
        pairs = F.sort_array(F.collect_list(F.struct(_c(order_by).alias("o"), val.alias("v"))))
        items = F.filter(F.transform(pairs, lambda p: p["v"]), lambda v: v.isNotNull())
    return df.groupBy(key).agg(items.alias(name))


def collect_set_by_key(df: DataFrame, keys: list[str], col: str, name: str = "values",
                       count_name: str | None = None) -> DataFrame:
    """Distinct non-NULL values per key, sorted; optionally the row count beside them.

    ``collect_set`` deduplicates on the map side, so what is shuffled is bounded by
    the number of distinct values, not the number of rows.
    """
    aggs = []
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    aggs.append(F.sort_array(F.collect_set(col)).alias(name))
    return df.groupBy(*keys).agg(*aggs)


def group_by_expression(df: DataFrame, expr: Column, col: str, key_name: str = "bucket",
                        name: str = "values") -> DataFrame:
    """Group by a computed key (parity, length, ...) and list the values, sorted."""
    return df.groupBy(expr.alias(key_name)).agg(F.sort_array(F.collect_list(col)).alias(name))


def parity(col: Column | str) -> Column:
    """'even' or 'odd' for an integer column."""
    return F.when(F.pmod(_c(col), F.lit(2)) == 0, F.lit("even")).otherwise(F.lit("odd"))


def concat_by_key(df: DataFrame, key: Column | str, col: str, order_by: str,
                  key_name: str = "key", name: str = "text", sep: str = "") -> DataFrame:
    """Join the values of each key into one string, in ``order_by`` order."""
    quoted_sep = sep.replace("'", "''")
    text = F.expr(f"listagg(`{col}`, '{quoted_sep}') WITHIN GROUP (ORDER BY `{order_by}`)")
    return df.groupBy(_c(key).alias(key_name)).agg(text.alias(name))


def fold_by_key(df: DataFrame, key: Column | str, col: str, zero: Column, fn,
                order_by: str, key_name: str = "key", name: str = "result") -> DataFrame:
    """Fold each key's values, in ``order_by`` order, starting from ``zero`` exactly once.

    The values are gathered per key (ordered by ``order_by``), then folded with
    ``fn(acc, value)``; the seed is applied once per key whatever the partitioning.
    """
    ordered = F.sort_array(F.collect_list(F.struct(F.col(order_by).alias("o"), F.col(col).alias("v"))))
    values = F.transform(ordered, lambda p: p["v"])
    return (df.groupBy(_c(key).alias(key_name))
            .agg(F.aggregate(values, zero, fn).alias(name)))
