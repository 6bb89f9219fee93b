"""Toxicity scores from a learned lexicon, misspellings included.

The lexicon holds the words that set toxic labelled documents apart. It is kept as a trie,
and each distinct word of a task is run against it as a Levenshtein automaton: its states
advance along the trie and a branch ends once it needs more than one edit. What
stands around a hit then tells abuse from quotation: hits within quotation marks or near
a word of reporting count apart, and a logistic regression weighs both kinds.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.text import Remembered, is_held_out, labelled_sample, map_texts, utf8
from churnscope.plans.workspace import ensure_checkpoint_dir

#: Words before and after a hit that decide whether it is quoted.
CONTEXT = 6

#: Terms in the lexicon at most, those that tell most first.
LEXICON_TERMS = 1000

#: Log-likelihood that a term needs over the share of toxic documents; 12 rules out chance for 160,000 words.
SURE = 12

#: Shorter terms must be spelled right.
FUZZY_LENGTH = 5

#: Words that announce a quotation, in the languages of the corpus.
REPORTING = frozenset("said says wrote called quote quoted quoting word term dit écrit cité mot sagte schrieb zitat wort dijo escribió cita palabra".split())

_MARKS = re.compile(r"[\"“”„«»]")
_NOT_WORD = re.compile(r"\W+")
EXACT, NEARLY, REPORTS, MARKED = 1, 2, 4, 8


def toxicity_scores(documents: DataFrame, labels: DataFrame, label: str = "toxic", threshold: float = 0.5, sample: int = 8192) -> DataFrame:
    """Score how likely each document is toxic.

    ``documents`` needs ``doc_id`` (integer) and ``text``, ``labels`` needs ``doc_id`` and the
    column ``label`` (0 or 1). Lexicon and weights come from at most ``sample`` labelled
    documents, none of the held-out fold. Returns ``doc_id, held_out, n_terms, score,
    predicted`` for every row. A null or empty text has no hits and gets a low score.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    known = labelled_sample(documents, labels, label, sample).checkpoint()
    terms = _lexicon(known)
    context = documents.sparkSession.sparkContext
    trie = context.broadcast(build_trie(terms))
    rows = known.mapInArrow(_features(trie, "label"), "label long, features array<double>").collect()
    weights = _fit(*_with_misspelled(np.array([r.features for r in rows]), np.array([r.label for r in rows], float)))
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = map_texts(docs, _features(trie, "doc_id"), "doc_id long, features array<double>")
    margin = sum((F.col("features")[k] * float(w) for k, w in enumerate(weights[1:])), F.lit(float(weights[0])))
    scored = found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), F.col("features")[N_HITS].cast("long").alias("n_terms"), (1 / (1 + F.exp(-margin))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _plain(word: bytes) -> str:
    return _NOT_WORD.sub("", word.decode("utf-8", "replace").lower())


def _lexicon(known: DataFrame) -> list[str]:
    """Words that toxic documents hold far more often than chance over all words of the sample allows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(utf8(batch.column("text")), batch.column("label").to_pylist()):
                seen[label > 0].update({_plain(w) for w in set(text.split())} - {""})
        words = list(seen[0] | seen[1])
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), *(pa.array([c[w] for w in words], pa.int64()) for c in seen)], names=["word", "clean", "toxic"])

    total = known.agg(F.count_if(F.col("label") > 0).alias("toxic"), F.count_if(F.col("label") <= 0).alias("clean")).first()
    counts = known.mapInArrow(count, "word string, clean long, toxic long").groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    base = (total.toxic + 1) / (total.toxic + total.clean + 2)
    share = (F.col("toxic") + 0.01) / (F.col("toxic") + F.col("clean") + 0.02)
    evidence = F.col("toxic") * F.ln(share / base) + F.col("clean") * F.ln((1 - share) / (1 - base))
    chosen = counts.where(F.length("word") >= 3).withColumn("evidence", evidence).where((share > 3 * base) & (F.col("evidence") >= SURE))
    return [r.word for r in chosen.orderBy(F.desc("evidence"), "word").limit(LEXICON_TERMS).collect()]


def build_trie(terms: list[str]) -> dict:
    """Nested dictionaries by character; the empty key holds the term that ends there."""
    root: dict = {}
    for term in terms:
        node = root
        for c in term:
            node = node.setdefault(c, {})
        node[""] = term
    return root


def nearest_term(word: str, trie: dict, edits: int = 1) -> tuple[str, int] | None:
    """The term of the trie within ``edits`` insertions, deletions or replacements of the word, and how many; the nearest and then first one.

    A state of the automaton is the number of letters read and of edits made. It advances
    together with a node of the trie; without edits left, only the word's own letters lead on.
    """
    best = None
    stack = [(trie, 0, 0)]
    while stack:
        node, read, made = stack.pop()
        if made < edits:
            for c, child in node.items():
                if c:
                    stack.append((child, read, made + 1))
                    if read < len(word) and c != word[read]:
                        stack.append((child, read + 1, made + 1))
            if read < len(word):
                stack.append((node, read + 1, made + 1))
                if word[read] in node:
                    stack.append((node[word[read]], read + 1, made))
        else:
            for c in word[read:]:
                node = node.get(c)
                if node is None:
                    break
            read = len(word)
        if node and read == len(word) and "" in node and (best is None or (made, node[""]) < best[::-1]):
            best = (node[""], made)
    return best


class _Kinds(Remembered):
    """What a word is: a term, nearly one, a word of reporting, marked as quoted."""

    def __init__(self, trie: dict):
        super().__init__()
        terms, stack = [], [trie]
        while stack:
            for key, child in stack.pop().items():
                terms.append(child) if not key else stack.append(child)
        self.terms = set(terms)
        long = [t for t in terms if len(t) >= FUZZY_LENGTH]
        self.long = build_trie(long)
        self.longest = max(map(len, long), default=0) + 1
        self.heads, self.tails = {t[:2] for t in long}, {t[-2:] for t in long}  # one edit leaves one end as it is

    def value_of(self, word: bytes) -> int:
        plain, kind = _plain(word), 0
        if plain in self.terms:
            kind = EXACT
        elif plain in REPORTING:
            kind = REPORTS
        elif FUZZY_LENGTH - 1 <= len(plain) <= self.longest and (plain[:2] in self.heads or plain[-2:] in self.tails):
            kind = NEARLY if nearest_term(plain, self.long) else 0
        if not word.isalnum() and _MARKS.search(word.decode("utf-8", "replace")):
            kind |= MARKED
        return kind


N_HITS = 4


def _document_features(text: bytes, kinds: _Kinds) -> list[float]:
    words = text.split()
    found = np.fromiter(map(kinds.__getitem__, words), np.int64, len(words))
    hits = np.flatnonzero(found & (EXACT | NEARLY))
    direct = [0, 0]
    quoted = 0
    for i in hits.tolist():
        before, after = found[max(0, i - CONTEXT) : i + 1], found[i : i + CONTEXT + 1]
        if (before & MARKED).any() and (after & MARKED).any() or ((before | 0) & REPORTS).any():
            quoted += 1
        else:
            direct[int(found[i] & NEARLY > 0)] += 1
    rate = 100 * direct[0] / max(len(words), 20)
    return [np.log1p(direct[0]), float(direct[0] >= 2), np.log1p(direct[1]), np.log1p(quoted), float(len(hits)), np.log1p(rate), np.log1p(len(words)) / 10]


def _features(trie, key: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = _Kinds(trie.value)
        for batch in batches:
            rows = [_document_features(t, kinds) for t in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column(key).cast(pa.int64()), pa.array(rows, pa.list_(pa.float64()))], names=[key, "features"])

    return run


def _with_misspelled(features: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows, and those with terms once more as if these were misspelled.

    Labelled texts may hold few misspelled terms, but many ordinary words that resemble one.
    """
    if not len(labels):
        return features, labels
    known = features[:, 0] > 0
    more = features[known]
    more[:, 2] = np.log1p(np.expm1(more[:, 0]) + np.expm1(more[:, 2]))
    more[:, [0, 1, 5]] = 0
    return np.vstack([features, more]), np.concatenate([labels, labels[known]])


def _fit(features: np.ndarray, labels: np.ndarray, ridge: float = 0.05) -> np.ndarray:
    """Weights of a logistic regression, intercept first, by Newton's method. The plain count of hits isn't used."""
    if not len(labels):
        return np.array([-3.0])
    x = np.hstack([np.ones((len(labels), 1)), features])
    x[:, 1 + N_HITS] = 0
    w, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (labels - p) - penalty * w)
    return w
