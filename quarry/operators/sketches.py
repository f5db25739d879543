"""Approximate quantiles with a stated rank error.

``percentile_approx`` keeps a mergeable quantile summary per task and merges the
summaries after the shuffle, so memory per group is fixed by the accuracy, not by
the number of rows. With ``accuracy = A`` the returned value's rank is within
``N / A`` of the exact rank, and it is always a value present in the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rank error 1 / 10000 of the row count: well inside a 1 % bound. Used for a single
# global summary, where memory does not multiply with groups.
DEFAULT_ACCURACY = 10_000
# Rank error 1 / 1000 per group: still ten times inside a 1 % bound, with a summary a
# tenth the size, since a task holds one summary per group it sees.
PER_GROUP_ACCURACY = 1_000


def approx_quantiles(df: DataFrame, col: str, probs: list[float], names: list[str],
                     accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One row of approximate quantiles of ``col`` (NULLs ignored)."""
    qs = F.percentile_approx(F.col(col), F.array(*[F.lit(p) for p in probs]), accuracy)
    return df.agg(qs.alias("__q")).select(
        *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def approx_median_by_key(df: DataFrame, key: str, col: str, name: str = "median",
                         count_name: str = "n", accuracy: int = PER_GROUP_ACCURACY,
                         key_name: str | None = None) -> DataFrame:
    """Per key with at least one non-NULL value: the exact count and an approximate median."""
    grouped: Column = F.col(key).alias(key_name or key)
    return (df.where(F.col(col).isNotNull())
            .groupBy(grouped)
            .agg(F.count(col).alias(count_name),
                 F.percentile_approx(F.col(col), F.lit(0.5), accuracy).alias(name)))
