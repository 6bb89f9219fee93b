"""The operators applied to the tables under a location.

``documents`` has ``doc_id, text, lang, source`` and more, ``labels`` has ``doc_id, quality, toxic``, and
``benchmark`` has ``item_id, text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm import benchmark_leaks, license_scan, near_duplicates, personal_data, piece_encoding, quality_rules, quality_votes, repeated_passages, secret_scan, source_divergence, toxicity
from churnscope.llm.text import read_table


def judged_documents(spark: SparkSession, location: str) -> DataFrame:
    """Text statistics of every document, and whether fixed and learned rules keep it."""
    return quality_rules.judge_quality(read_table(spark, location, "documents"), read_table(spark, location, "labels"))


def quality_scored_documents(spark: SparkSession, location: str) -> DataFrame:
    """A quality score for every document."""
    return quality_votes.quality_scores(read_table(spark, location, "documents"), read_table(spark, location, "labels"))


def toxicity_scored_documents(spark: SparkSession, location: str) -> DataFrame:
    """A toxicity score for every document."""
    return toxicity.toxicity_scores(read_table(spark, location, "documents"), read_table(spark, location, "labels"))


def documents_without_repeats(spark: SparkSession, location: str) -> DataFrame:
    """For every document, how many words lie in passages of 35 words that occur elsewhere, and a digest of the rest."""
    return repeated_passages.remove_repeated_passages(read_table(spark, location, "documents"), window=35).drop("kept_text")


def leaked_benchmark_items(spark: SparkSession, location: str) -> DataFrame:
    """Pairs of documents and benchmark items in them."""
    return benchmark_leaks.benchmark_leaks(read_table(spark, location, "documents"), read_table(spark, location, "benchmark"))


def near_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """The group of every document under a similarity of 0.8 of two-word shingles."""
    return near_duplicates.near_duplicate_groups(read_table(spark, location, "documents"), shingle=2, percent=80)


def documents_with_personal_data(spark: SparkSession, location: str) -> DataFrame:
    """The personal data found in every document."""
    return personal_data.find_personal_data(read_table(spark, location, "documents"))


def documents_with_secrets(spark: SparkSession, location: str) -> DataFrame:
    """The secrets found in every document."""
    return secret_scan.find_secrets(read_table(spark, location, "documents"))


def encoded_documents(spark: SparkSession, location: str) -> DataFrame:
    """The piece ids of every document, and whether they spell its text again."""
    vocabulary = piece_encoding.load_vocabulary(spark)
    decoded = piece_encoding.decode_pieces(piece_encoding.encode_pieces(read_table(spark, location, "documents"), vocabulary), vocabulary)
    return decoded.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", F.sha2("text", 256).eqNullSafe(F.col("text_sha256")).alias("round_trip"))


def diverging_sources(spark: SparkSession, location: str) -> DataFrame:
    """How much each source's words differ from those of other sources, and which ones stand out."""
    return source_divergence.source_divergence(read_table(spark, location, "documents"))


def licensed_documents(spark: SparkSession, location: str) -> DataFrame:
    """The licenses that every document names."""
    return license_scan.find_licenses(read_table(spark, location, "documents"))
