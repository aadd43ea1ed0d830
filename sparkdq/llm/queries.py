"""Jobs over the corpus tables ``documents, labels, pages, conversations`` of an input folder.

Each takes ``(spark, base_dir)`` and covers whole tables and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkdq.llm import (
    byte_bpe, chat_windows, collocations, exact_dedup, license_digests, line_quality,
    ngram_language, sentence_pieces, simhash, source_mix, subword_classifier, token_alignment,
    warc_bundles,
)
from sparkdq.sources.tables import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
KEEP_FROM = 0.3  # quality score from which a document counts as good


def vocabulary_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Ranks of the multilingual vocabulary in ``tokenizer_dir`` (default: ``TOKENIZER_DIR``)."""
    return byte_bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> bytes:
    """Content of a file in ``tokenizer_dir`` (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokenize every document and decode it again, as digests that prove the round trip."""
    ranks = vocabulary_ranks()
    encoded = byte_bpe.encode(read_table(spark, base_dir, "documents"), ranks)
    return encoded.select("doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"),
                          F.sha2(byte_bpe.decode(F.col("tokens"), ranks), 256)
                          .alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group near-copies among the documents by fingerprints of 3-word shingles."""
    return simhash.near_duplicates(read_table(spark, base_dir, "documents"),
                                   shingle_words=3, max_bits=2)


def exact_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are copies, and which copy stays."""
    return exact_dedup.exact_duplicates(read_table(spark, base_dir, "documents"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reading order that gives every source its share of the training stream."""
    return (source_mix.mix_sources(read_table(spark, base_dir, "documents"))
            .select("doc_id", "source", "mix_slot", "mix_start"))


def document_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge documents by rules on their words and lines."""
    return line_quality.text_quality(read_table(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict the language of every document; a quarter of them is held out of learning."""
    docs = read_table(spark, base_dir, "documents").select(
        "doc_id", "text", "lang", (ngram_language.hash_fold("doc_id", 4) == 2).alias("held_out"))
    profiles = ngram_language.learn_profiles(docs.filter(~F.col("held_out")))
    found = docs.withColumn("found", ngram_language.language_of(profiles, F.col("text")))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to web archives and list what reading them back gives."""
    bundles = warc_bundles.archive(read_table(spark, base_dir, "pages"))
    return warc_bundles.read_bundles(bundles).withColumnRenamed("record_id", "page_id")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences and licence notices found in the documents."""
    return license_digests.scan_licenses(read_table(spark, base_dir, "documents"))


def document_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score documents with a classifier learned from labels; a fifth of them is held out."""
    docs = read_table(spark, base_dir, "documents").select(
        "doc_id", "text", (ngram_language.hash_fold("doc_id", 5) == 0).alias("held_out"))
    labels = read_table(spark, base_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = subword_classifier.train(docs.filter(~F.col("held_out")).join(labels, "doc_id"))
    scored = docs.withColumn("score", subword_classifier.chance_of(model, F.col("text")))
    return scored.select("doc_id", "held_out", "score",
                         (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def chat_training_windows(turns: DataFrame) -> DataFrame:
    """Format conversations for training and digest what the windows hold, per conversation."""
    return chat_windows.conversation_digests(chat_windows.chat_windows(turns))


def piece_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document into sentence pieces and decode it again, as digests."""
    model = tokenizer_file(PIECE_MODEL)
    encoded = sentence_pieces.encode(read_table(spark, base_dir, "documents"), model)
    return encoded.select(
        "doc_id", "n_tokens",
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(sentence_pieces.decode(F.col("ids"), model), 256).alias("decoded_sha256"))


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases of each language whose words occur together far more often than by chance."""
    return collocations.top_phrases(read_table(spark, base_dir, "documents"))


def aligned_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document."""
    return token_alignment.align_tokens(
        read_table(spark, base_dir, "documents"), tokenizer_file(BYTE_TOKENIZER).decode(),
        tokenizer_file(PIECE_MODEL))[0]
