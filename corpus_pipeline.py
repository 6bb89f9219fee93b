"""Preparing a corpus for training in stages, each written as Parquet and read by the next.

Bad documents go first, then near duplicates and documents that hold benchmark items.
Secrets are masked in the rest, which is then encoded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm import benchmark_leaks, near_duplicates, piece_encoding, quality_rules, secret_scan
from churnscope.llm.text import lacking, read_table
from churnscope.plans.workspace import fresh_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that fixed and learned quality rules keep."""
    return quality_rules.keep_good(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: five-word shingles, similarity 0.8 or more."""
    others = near_duplicates.near_duplicate_groups(docs, shingle=5, percent=80).where("not kept").select("doc_id")
    return lacking(docs, others, "doc_id")


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark item."""
    leaks = benchmark_leaks.benchmark_leaks(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with ``[secret]`` in place of each secret in their texts."""
    return secret_scan.mask_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each document, and whether they spell its text again."""
    vocabulary = piece_encoding.load_vocabulary(spark)
    decoded = piece_encoding.decode_pieces(piece_encoding.encode_pieces(docs, vocabulary), vocabulary)
    return decoded.select("doc_id", "pieces", F.sha2("text", 256).eqNullSafe(F.col("text_sha256")).alias("round_trip"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_leaks),
    ("secrets", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written to a new shared folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), fresh_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(k))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
