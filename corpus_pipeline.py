"""Corpus pipeline: from raw documents to a deduplicated, mixed and tokenized training set.

Each stage takes ``(spark, docs, base_dir)``, works on all documents that the one before it
kept, and is written as Parquet before the next one starts, so a failed run loses one stage
at most.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkdq.llm import byte_bpe, exact_dedup, ngram_language, simhash, source_mix
from sparkdq.llm.queries import vocabulary_ranks
from sparkdq.sources.storage import stored
from sparkdq.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without text in any language: null, empty, or without a letter."""
    profiles = ngram_language.learn_profiles(docs)
    if not profiles:  # no document is labelled with its language
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    language = ngram_language.language_of(profiles, F.col("text"))["lang_pred"]
    return docs.filter(language != ngram_language.UNKNOWN)


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Put the documents into the order in which sources meet their target weights."""
    return source_mix.in_mixed_order(docs)


def tokenize(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """``doc_id, n_tokens, tokens, mix_file, mix_row``: sorted by the last two, it is the mix.

    Files are read in any order, so each document keeps its place in the files of the mix;
    ``docs`` must come straight from them.
    """
    place = F.struct("doc_id", F.col("_metadata.file_name").alias("mix_file"),
                     F.col("_metadata.row_index").alias("mix_row"))
    encoded = byte_bpe.encode(docs.select(place.alias("place"), "text"), vocabulary_ranks(), "place")
    return encoded.select("place.doc_id", "n_tokens", "tokens", "place.mix_file", "place.mix_row")


STAGES = [
    ("identify languages", identify_languages),
    ("drop exact copies", drop_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the tokenized corpus as stored."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
