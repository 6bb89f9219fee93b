"""Quality scores by votes of the most similar labelled documents.

Texts become latent-semantic vectors: terms are words and word shapes (``Word,`` and
``WORD!!`` have the shapes ``Aa,`` and ``A!``) and repetitions, and a truncated singular
value decomposition of the labelled texts gives the latent space. The labelled vectors
are sent to every task, which compares each of its documents with all of them, a block
of documents at a time.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.text import Remembered, is_held_out, labelled_sample, map_texts, utf8

WORD_TERMS, SHAPE_TERMS = 1024, 1000
SAME_WORD_TWICE, SAME_WINDOW_TWICE, TERMS = WORD_TERMS + SHAPE_TERMS, WORD_TERMS + SHAPE_TERMS + 1, 2048
LATENT = 32

#: Documents compared at once.
BLOCK = 512

_CLASS = bytes(97 if 97 <= c <= 122 or c > 127 else 65 if 65 <= c <= 90 else 48 if 48 <= c <= 57 else c for c in range(256))
_RUN = re.compile(rb"(.)\1+")


class Voters(NamedTuple):
    """A latent space with the labelled documents in it."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest neighbours, weighted by their similarity."""
        base = (self.labels.sum() + 1) / (len(self.labels) + 2)
        if not len(self.labels):
            return np.full(len(terms), base)
        like = np.maximum(_unit(terms @ self.projection) @ self.vectors.T, 0)
        near = np.argpartition(-like, min(self.neighbours, len(self.labels)) - 1, axis=1)[:, : self.neighbours]
        weight = np.take_along_axis(like, near, 1).astype(np.float64) ** 8
        return ((weight * self.labels[near]).sum(1) + 1e-6 * base) / (weight.sum(1) + 1e-6)


def quality_scores(documents: DataFrame, labels: DataFrame, label: str = "quality", threshold: float = 0.3, neighbours: int = 15, sample: int = 4096) -> DataFrame:
    """Score how likely each document has label 1.

    ``documents`` needs ``doc_id`` (integer) and ``text``, ``labels`` needs ``doc_id`` and the
    column ``label`` (0 or 1). At most ``sample`` labelled documents vote, none of the
    held-out fold. Returns ``doc_id, held_out, score, predicted`` for every row; null and
    empty texts, and all texts if nothing is labelled, get the share of label 1.
    """
    known = labelled_sample(documents, labels, label, sample).mapInArrow(_terms_of_labelled, "terms binary, label int").collect()
    terms = np.array([np.frombuffer(r.terms, np.float32) for r in known]).reshape(-1, TERMS)
    voters = documents.sparkSession.sparkContext.broadcast(tuple(_fit(terms, np.array([r.label for r in known]), neighbours)))
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    scored = map_texts(docs, _vote(voters), "doc_id long, score double")
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


class _Terms(Remembered):
    """The terms of a word, its shape above its own."""

    def value_of(self, word: bytes) -> int:
        shape = _RUN.sub(rb"\1", word.translate(_CLASS))[:12]
        return zlib.crc32(word.lower()) % WORD_TERMS | (zlib.crc32(shape) % SHAPE_TERMS) << 10


def _term_vector(text: bytes, cache: _Terms) -> np.ndarray:
    """Square roots of the share of words that have each term."""
    out = np.zeros(TERMS, np.float32)
    words = text.split()
    if words:
        both = np.fromiter(map(cache.__getitem__, words), np.int64, len(words))
        out[:WORD_TERMS] = np.bincount(both & (WORD_TERMS - 1), minlength=WORD_TERMS)
        out[WORD_TERMS:SAME_WORD_TWICE] = np.bincount(both >> 10, minlength=SHAPE_TERMS)
        out[SAME_WORD_TWICE] = (both[1:] == both[:-1]).sum()
        windows = both[:-2] << 40 ^ both[1:-1] << 20 ^ both[2:]
        out[SAME_WINDOW_TWICE] = len(windows) - len(np.unique(windows))
    return np.sqrt(out / max(len(words), 1))


def _terms_of_labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cache = _Terms()
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([_term_vector(t, cache).tobytes() for t in utf8(batch.column("text"))], pa.binary()), batch.column("label")], names=["terms", "label"])


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _fit(terms: np.ndarray, labels: np.ndarray, neighbours: int) -> Voters:
    """Randomised decomposition with two power iterations."""
    rows = _unit(terms)
    basis = rows @ np.random.default_rng(0).normal(size=(TERMS, LATENT + 16)).astype(np.float32)
    for _ in range(2):
        basis = rows @ (rows.T @ np.linalg.qr(basis)[0])
    right = np.linalg.svd(np.linalg.qr(basis)[0].T @ rows, full_matrices=False)[2][:LATENT].T
    return Voters(right.astype(np.float32), _unit(rows @ right).astype(np.float32), labels, neighbours)


def _vote(voters) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, own = _Terms(), Voters(*voters.value)
        for batch in batches:
            for lo in range(0, batch.num_rows, BLOCK):
                part = batch.slice(lo, BLOCK)
                terms = np.array([_term_vector(t, cache) for t in utf8(part.column("text"))])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(own.scores(terms), pa.float64())], names=["doc_id", "score"])

    return run
