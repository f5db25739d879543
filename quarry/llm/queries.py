"""Ready-made jobs over a folder of Parquet tables, each returning one row per input row or finding."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.embedding_dedup import near_duplicate_vectors
from quarry.llm.jaccard_join import similar_documents
from quarry.llm.language import identify_languages
from quarry.llm.packing import pack_documents
from quarry.llm.phrases import collocations
from quarry.llm.piece_codec import encoding_digests
from quarry.llm.quality import quality
from quarry.llm.repeats import repeated_passages
from quarry.llm.sharding import assign_shards
from quarry.llm.token_counts import count_tokens
from quarry.llm.toxicity import score_toxicity
from quarry.llm.warc import archive_pages
from quarry.session import load


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per embedding: links of cosine 0.93 or more with the same label, and the group they form."""
    return near_duplicate_vectors(load(spark, root, "embeddings"))


def document_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its number of word 5-grams and its group at Jaccard similarity 0.8."""
    return similar_documents(load(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per document: text statistics, and whether base rules and perplexity band keep it."""
    return quality(load(spark, root, "documents"))


def word_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per document: tokens under the lower-casing word vocabulary, and whether they exceed 2048."""
    return count_tokens(load(spark, root, "documents"), tokenizer("word_bpe_49k.json"))


def piece_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Per document: number and digest of its SentencePiece ids, and digest of the decoded text."""
    return encoding_digests(load(spark, root, "documents"), tokenizer("piece_bpe_32k.model"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Per document piece: its place in training sequences of 1024 tokens."""
    return pack_documents(load(spark, root, "documents"), tokenizer("byte_bpe_50k.json"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the language predicted from its text."""
    return identify_languages(load(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how likely its text is toxic."""
    return score_toxicity(load(spark, root, "documents"), load(spark, root, "labels"))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Spans of documents in passages of 50 or more words that other documents hold too."""
    return repeated_passages(load(spark, root, "documents"))


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Per page: its record in the WARC files written from all pages, as read back from them."""
    return archive_pages(load(spark, root, "pages"))


def language_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Per language: the 2000 phrases of 2 to 5 words that occur most above chance."""
    return collocations(load(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its place in 24 shards chosen by its id, and its shard once there are 25.

    ``size`` is the text's length in bytes plus 8 for the id; a null text has no bytes.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = load(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"))
    return assign_shards(docs, "doc_id", 24)
