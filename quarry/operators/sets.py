"""Set operations: union keeping duplicates, distinct intersection, subtraction by match."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def union_all(*frames: DataFrame) -> DataFrame:
    """All rows of all inputs, duplicates kept, columns matched by name."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def intersect_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows present in both inputs, each once; NULLs compare equal.

    Both sides are deduplicated first: ``distinct`` aggregates partially before
    its shuffle, so a value repeated in a third of the rows costs one row per task,
    and the semi-join that follows sees each value once.
    """
    return left.distinct().intersect(right.distinct())


def subtract_keep_duplicates(left: DataFrame, right: DataFrame) -> DataFrame:
    """Remove every left row that matches any right row; the survivors keep their repeats.

    Rows match when all columns are equal, NULLs included. This differs from both
    ``subtract`` (which also deduplicates) and ``exceptAll`` (which removes one copy
    per match). The right side is deduplicated first.
    """
    names = left.columns
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") for c in names]).distinct()
    cond = reduce(lambda a, b: a & b,
                  [F.col(c).eqNullSafe(F.col(f"__r_{c}")) for c in names])
    return left.join(renamed, cond, "left_anti")
