"""Connected components of a graph given as an edge table, without gathering the graph anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored


def _star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Connect each edge's far end, and the node itself, to the node's least neighbour."""
    joined = edges.join(least, "u")
    return joined.select(F.col("v").alias("u"), F.col("m").alias("v"))


def components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge: ``(node, component_id)``.

    ``edges`` holds two columns of 64-bit ids; direction, repeats, loops and nulls do not
    matter. ``component_id`` is the least id of the component. Each round ties every node's
    larger neighbours, then its smaller ones, to the least id it sees, so that even a long
    chain becomes a star within a logarithmic number of rounds. Only minima are aggregated,
    and a node with very many edges is an ordinary skewed join key that Spark splits.
    """
    a, b = edges.columns
    step = stored(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                  .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))).distinct(), "edges")
    while True:
        # Done when each node has one edge, to a node that has no smaller neighbour itself.
        roots = step.select(F.col("v").alias("u")).distinct()
        if (step.groupBy("u").count().where("count > 1").isEmpty()
                and step.join(roots, "u", "left_semi").isEmpty()):
            return step.select(F.col("u").alias("node"), F.col("v").alias("component_id")).union(
                roots.select("u", "u"))
        both = step.union(step.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = _star(both.where("v > u"), least).where("u != v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = _star(large, least).union(least.select("u", "m")).where("u != v").distinct()
        step = stored(small, "edges")
