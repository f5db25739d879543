"""Documents that were delivered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored


def single_rows(docs: DataFrame) -> DataFrame:
    """One row for each ``doc_id``, with all columns.

    Rows with the same id are one document that was delivered several times. Where their texts differ, the
    longest is kept, so that a truncated delivery never replaces a full one. Rows without an id all stay.
    """
    repeated = stored(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"),
                      "repeated-ids")
    if repeated.isEmpty():
        return docs
    longest = F.max_by(F.struct(*docs.columns), F.struct(F.coalesce(F.length("text"), F.lit(-1)), "text")).alias("row")
    single = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(longest).select("row.*")
    others = docs.join(repeated, "doc_id", "left_anti").select(*docs.columns)
    return others.unionByName(stored(single, "single-rows"))
