"""Benchmark items that turn up in a corpus, reworded ones included.

Latent semantic retrieval: the items' passages become vectors of term weights, and a
randomised singular value decomposition, whose products Spark sums up over the passages,
gives a small space that tells them apart. Every window of every document is projected
into it and compared with all passages. Where the cosine is high, the item and the
text around the window are compared word by word: by the longest common subsequence of
telling words, and by whether the item's answer (its last sentence) is there.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.text import map_texts, plain_words, utf8
from churnscope.plans.workspace import ensure_checkpoint_dir

#: Hashed terms. The corpus's term weights and the latent space are vectors of this length at most.
TERMS = 1 << 18

#: Words of a passage or window; windows start every half of it.
WINDOW = 32

LATENT = 128

#: Terms that make up a larger share of all words tell nothing.
COMMON = 0.003

#: Items searched for in one pass over the documents. It bounds what tasks receive.
ITEMS_A_PASS = 10_000

#: Bytes of text that are projected at once.
BLOCK = 500_000

_PARTS = 16
_SENTENCE = re.compile(rb"(?<=[.!?])\s+")


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, alike: float = 0.4, verbatim: float = 0.7, reworded: float = 0.5) -> DataFrame:
    """Pairs of documents and benchmark items that they contain.

    ``documents`` needs ``doc_id`` (integer) and ``text``, ``benchmark`` needs ``item_id``
    (integer) and ``text``; other columns are ignored. ``alike`` is the least cosine, as a share
    of what the passage itself reaches. An item is contained if a document has, in order, the
    share ``verbatim`` of its telling words or of those of one of its passages, or the share
    ``reworded`` and its answer.

    Returns ``doc_id, item_id, similarity, overlap, has_answer``, a row for each pair. Null and
    empty texts, and items without a telling word, match nothing. Repeated items are all listed.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null")
    weights = _term_weights(docs)
    passes = -(-items.count() // ITEMS_A_PASS) or 1
    found = [_search(docs, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k), weights, alike, verbatim, reworded) for k in range(passes)]
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out.groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"), F.max("overlap").alias("overlap"), F.max("has_answer").alias("has_answer"))


def _term_weights(docs: DataFrame) -> np.ndarray:
    """Logarithms of how rare each term is among all words of the corpus's distinct texts; 0 for common ones.

    In windows this short, a term's occurrences are as good as the windows that hold it.
    Copies don't count, or an item in a text with many copies would have no telling word.
    """

    def once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            new = [k not in seen and not seen.add(k) for k in batch.column("key").to_pylist()]
            yield batch.filter(pa.array(new, pa.bool_()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(TERMS, np.int64)
        for batch in once(batches):
            for data, _ in _blocks(batch):
                total += np.bincount(_terms(plain_words(data)[1]), minlength=TERMS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["term", "n"])

    # each task drops its own copies first, so that few of a text meet in one task
    texts = map_texts(docs.select(F.xxhash64("text").alias("key"), "text"), once, "key long, text string").repartition("key")
    counts = map_texts(texts, count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros(TERMS)
    seen[counts.column("term").to_numpy()] = counts.column("n").to_numpy()
    share = (seen + 1) / (seen.sum() + TERMS)
    return np.where(share > max(COMMON, 20 / TERMS), 0, -np.log(share)).astype(np.float32)


def _terms(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(TERMS)).astype(np.int64)


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, list[tuple[int, int]]]]:
    """Bytes of whole texts, one after the other, with each text's row and where it ends."""
    texts, rows, size = [], [], 0
    for row, text in enumerate(utf8(batch.column("text"))):
        texts.append(text)
        size += len(text) + 1
        rows.append((row, size))
        if size >= BLOCK:
            yield np.frombuffer(b"\n".join(texts) + b"\n", np.uint8), rows
            texts, rows, size = [], [], 0
    if texts:
        yield np.frombuffer(b"\n".join(texts) + b"\n", np.uint8), rows


def _search(docs: DataFrame, items: DataFrame, weights: np.ndarray, alike: float, verbatim: float, reworded: float) -> DataFrame:
    context = docs.sparkSession.sparkContext
    passages = map_texts(items, _passages(context.broadcast(weights)), "item_id long, words binary, answer binary, part binary, terms binary").checkpoint()
    used = np.unique(np.concatenate([np.empty(0, np.int64), *(np.frombuffer(r.terms, np.int64) for r in passages.select("terms").collect())]))
    place = np.full(TERMS, -1, np.int32)
    place[used] = np.arange(len(used))
    shared = context.broadcast((weights, place))
    space = _latent_space(passages, shared, len(used))
    known = [(r.item_id, r.words, r.answer, r.part, r.terms) for r in passages.collect()]
    vectors = np.array([_row(t, weights) @ space[place[np.frombuffer(t, np.int64)]] for *_, t in known], np.float32).reshape(len(known), space.shape[1])
    model = context.broadcast((weights, place, space, vectors, [k[:4] for k in known], alike, verbatim, reworded))
    return map_texts(docs, _matches(model), "doc_id long, item_id long, similarity double, overlap double, has_answer boolean")


def _passages(weights) -> Callable:
    """Windows of the items' telling words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item_id, text in zip(batch.column("item_id").to_pylist(), utf8(batch.column("text"))):
                words = plain_words(np.frombuffer(text, np.uint8))[1]
                answer = plain_words(np.frombuffer(_SENTENCE.split(text.strip())[-1], np.uint8))[1]
                telling = weights.value[_terms(words)] > 0
                for lo in range(0, max(1, len(words) - WINDOW // 2), WINDOW // 2):
                    part = words[lo : lo + WINDOW][telling[lo : lo + WINDOW]]
                    if len(part):
                        rows.append((item_id, words[telling].tobytes(), answer[weights.value[_terms(answer)] > 0].tobytes(), part.tobytes(), np.unique(_terms(part)).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.binary() if i else pa.int64()) for i in range(5)], names=["item_id", "words", "answer", "part", "terms"])

    return run


def _row(terms: bytes, weights: np.ndarray) -> np.ndarray:
    """Weights of a passage's terms, of length 1 in all."""
    row = weights[np.frombuffer(terms, np.int64)]
    return row / np.linalg.norm(row)


def _latent_space(passages: DataFrame, shared, terms: int) -> np.ndarray:
    """The leading right singular vectors of the passages' matrix, a row for each term.

    A random start is multiplied by the matrix and its transpose a few times. Tasks do so for
    their own passages, and Spark adds up the products in parts.
    """
    context = passages.sparkSession.sparkContext
    width = min(LATENT + 16, max(terms, 1))
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(terms, width)))[0].astype(np.float32)
    for _ in range(4):
        now = context.broadcast(basis)

        def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            (weights, place), out = shared.value, np.zeros_like(now.value)
            for batch in batches:
                for row in batch.column("terms").to_pylist():
                    at, values = place[np.frombuffer(row, np.int64)], _row(row, weights)
                    out[at] += np.outer(values, values @ now.value[at])
            parts = np.array_split(out, _PARTS)
            yield pa.RecordBatch.from_arrays([pa.array(range(_PARTS), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], names=["part", "sums"])

        def added(table: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(x, np.float32) for x in table.column("sums").to_pylist())
            return pa.table({"part": table.column("part").slice(0, 1), "sums": pa.array([total.tobytes()], pa.binary())})

        sums = passages.select("terms").mapInArrow(multiplied, "part int, sums binary").groupBy("part").applyInArrow(added, "part int, sums binary").collect()
        if not sums:
            break
        product = np.concatenate([np.frombuffer(r.sums, np.float32) for r in sorted(sums, key=lambda r: r.part)]).reshape(terms, width)
        basis = np.linalg.qr(product)[0].astype(np.float32)
    return np.ascontiguousarray(basis[:, :LATENT])


def common_length(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, a bit for each element of ``a``."""
    where: dict[int, int] = {}
    for k, x in enumerate(a.tolist()):
        where[x] = where.get(x, 0) | 1 << k
    state = full = (1 << len(a)) - 1
    for x in b.tolist():
        if x in where:
            hit = state & where[x]
            state = (state + hit | state - hit) & full
    return len(a) - state.bit_count()


def _matches(model) -> Callable:
    half = WINDOW // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, place, space, vectors, items, alike, verbatim, reworded = model.value
        items = [(i, *(np.frombuffer(x, np.uint64) for x in parts)) for i, *parts in items]
        reach = np.linalg.norm(vectors, axis=1)
        unit = vectors / np.maximum(reach, 1e-9)[:, None]
        for batch in batches:
            rows = []
            for data, texts in _blocks(batch) if items else ():
                starts, words = plain_words(data)
                terms = _terms(words)
                ends = np.searchsorted(starts, [end for _, end in texts])
                firsts = np.concatenate([[0], ends[:-1]])
                # half windows of each text, and one more so that no window reaches into the next text
                halves = -(-(ends - firsts) // half) + 1
                offset = np.concatenate([[0], np.cumsum(halves)])
                owner = np.repeat(np.arange(len(texts)), ends - firsts)
                half_of = offset[owner] + (np.arange(len(words)) - firsts[owner]) // half
                norms = np.bincount(half_of, weights[terms].astype(np.float64) ** 2, offset[-1])
                sums = np.zeros((offset[-1], space.shape[1]), np.float32)
                known = np.flatnonzero(place[terms] >= 0)
                if not len(known):
                    continue
                group = half_of[known]
                edges = np.flatnonzero(np.diff(group, prepend=-1))
                sums[group[edges]] = np.add.reduceat(space[place[terms[known]]] * weights[terms[known]][:, None], edges)
                windows, lengths = sums[:-1] + sums[1:], np.sqrt(norms[:-1] + norms[1:])
                near = np.flatnonzero(np.linalg.norm(windows, axis=1) >= alike * reach.min() * np.maximum(lengths, 1e-9))
                likeness = windows[near] @ unit.T / np.maximum(lengths[near], 1e-9)[:, None]
                best: dict[tuple[int, int], tuple[float, float, bool]] = {}
                telling = weights[terms] > 0
                for w, k in zip(*np.nonzero(likeness >= alike * reach)):
                    text = int(np.searchsorted(offset, near[w], "right")) - 1
                    item_id, item, answer, part = items[k]
                    at = firsts[text] + (near[w] - offset[text]) * half
                    lo, hi = max(firsts[text], at - 2 * len(item)), min(ends[text], at + WINDOW + 2 * len(item))
                    around = words[lo:hi][telling[lo:hi]]
                    overlap = common_length(item, around) / len(item)
                    answered = bool(len(answer)) and common_length(answer, around) == len(answer)
                    lo, hi = max(firsts[text], at - half), min(ends[text], at + WINDOW + half)
                    if overlap >= verbatim or overlap >= reworded and answered or common_length(part, words[lo:hi]) >= verbatim * len(part):
                        key = (text, int(k))
                        best[key] = max(best.get(key, (0.0, 0.0, False)), (float(likeness[w, k]), overlap, answered))
                rows += [(texts[text][0], items[k][0], *values) for (text, k), values in best.items()]
            ids = batch.column("doc_id").take(pa.array([r[0] for r in rows], pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, *(pa.array([r[i] for r in rows], t) for i, t in ((1, pa.int64()), (2, pa.float64()), (3, pa.float64()), (4, pa.bool_())))], names=["doc_id", "item_id", "similarity", "overlap", "has_answer"])

    return run
