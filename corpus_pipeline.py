"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and works on everything that the one before it kept.
All but the last return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.deliveries import single_rows
from quarry.llm.jaccard_join import similar_documents
from quarry.llm.language import UNKNOWN, identify_languages
from quarry.llm.packing import pack_documents
from quarry.llm.quality import quality
from quarry.llm.queries import tokenizer
from quarry.llm.repeats import remove_repeats
from quarry.llm.storage import SMALL_BATCHES, stored
from quarry.session import load

#: A text whose likeliest language is less probable than this is in no language that is known.
LEAST_PROBABILITY = 0.4


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents by id. Only ids are written and joined, so a short list is sent to the tasks."""
    return docs.join(stored(rejected.select("doc_id"), "rejected"), "doc_id", "left_anti").select(*docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves, or have an unusual perplexity.

    Of a document that was delivered several times, only the fullest row is judged and kept, so that a rejected
    copy never takes the others with it. Null and empty texts are too short. Rows without an id all stay.
    """
    docs = single_rows(docs)
    return _without(docs, quality(docs).where("not kept"))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language.

    Where no language can be learned, as no document has one, only texts that are null or have no
    letter are dropped.
    """
    found = stored(identify_languages(docs), "languages")
    if found.where(F.col("lang_pred") != UNKNOWN).isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return _without(docs, found.where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < LEAST_PROBABILITY)))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and one row of each id (see ``single_rows``)."""
    docs = single_rows(docs)
    return _without(docs, similar_documents(docs).where("component_id != doc_id"))


def distinct_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one copy of each long passage that several documents share.

    Null, empty and short texts stay as they are; a document that consisted of repeats alone goes.
    """
    return remove_repeats(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents' tokens out in training sequences: one row for each piece. Null texts count as empty."""
    return pack_documents(docs, tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", quality_rules),
    ("language_id", known_language),
    ("ngram_jaccard_join", distinct_documents),
    ("suffix_array_dedup", distinct_passages),
    ("best_fit_packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name, SMALL_BATCHES)
    return docs
