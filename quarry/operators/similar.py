"""Texts that differ by a single character, found by equi-joins instead of comparing all pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_edit_apart(df: DataFrame, col: str) -> DataFrame:
    """All pairs of texts that inserting, deleting or replacing exactly one character turns into each other.

    ``df`` holds each text once, in ``col``; NULLs are left out. All columns come back for both texts, as
    ``<name>_a`` for the smaller text and ``<name>_b`` for the larger. Characters are Unicode code points.

    Each text is listed once for each of its characters, without that character. Texts of equal length
    are a pair when they agree after losing the character at the same place; others when the longer one
    becomes the shorter. So only pairs are ever joined. The work for a text grows with the square of its
    length.
    """
    columns = df.columns
    texts = df.where(F.col(col).isNotNull())
    size = F.char_length(col)
    cut = (texts.where(size > 0).withColumn("__at", F.explode(F.sequence(F.lit(1), size)))
           .withColumn("__rest", F.expr(f"concat(substring(`{col}`, 1, __at - 1), substring(`{col}`, __at + 1))")))

    def sided(frame: DataFrame, side: str) -> DataFrame:
        return frame.select(F.struct(*columns).alias(side), *[c for c in frame.columns if c.startswith("__")])

    replaced = (sided(cut, "x").join(sided(cut, "y"), ["__at", "__rest"])
                .where(F.col(f"x.{col}") < F.col(f"y.{col}")).select("x", "y"))
    shorter = sided(texts.withColumn("__rest", F.col(col)), "y")
    # Runs of one character give the same rest several times.
    removed = sided(cut, "x").drop("__at").distinct().join(shorter, "__rest")
    ordered = F.col(f"x.{col}") < F.col(f"y.{col}")
    removed = removed.select(F.when(ordered, F.col("x")).otherwise(F.col("y")).alias("x"),
                             F.when(ordered, F.col("y")).otherwise(F.col("x")).alias("y"))
    return replaced.union(removed).select(*[
        F.col(f"{side}.{c}").alias(f"{c}_{end}") for c in columns for side, end in (("x", "a"), ("y", "b"))])
