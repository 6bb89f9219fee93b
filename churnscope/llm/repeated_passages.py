"""Removing word passages that occur more than once in a corpus.

Fixed blocks of every document serve as anchors. A repeated passage of at least
``window`` words must contain a whole anchor block of either occurrence, so every
rolling window of block length is probed against the anchors, and only the
surroundings of hits are compared further. Hits are extended to maximal exact
repeats by comparing all ``window``-word sequences that contain one.

Documents are dealt into groups of a few megabytes. A group sends each distinct
hash at most twice, to the bucket that the hash names, and learns which of its
hashes occur elsewhere. So a passage shared by a third of all documents costs a
bucket two entries a group.
"""

from __future__ import annotations

from hashlib import sha256
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.text import WordHashes, utf8, window_hashes

#: Bytes of text in a group of documents, and so the memory that a task needs.
GROUP_BYTES = 6_000_000

_SENT = "bucket long, grp long, anchors binary, others binary"
_HEARD = "grp long, hashes binary"
_RESULT = "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string"


def remove_repeated_passages(documents: DataFrame, window: int = 35) -> DataFrame:
    """Drop every word that lies in a ``window``-word sequence starting at two or more places.

    ``documents`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.
    All windows are judged on the input, the same document's included. Returns
    ``doc_id, n_words, n_removed, kept_text, kept_sha256`` for every row; kept words
    are joined by one space. A null or empty text has no words and gives an empty text.
    Rows with a null or repeated ``doc_id`` are judged like any other row.
    """
    if window < 2:
        raise ValueError("window must be at least 2 words")
    text = F.col("text").cast("string")
    size = documents.select(F.sum(F.octet_length(text))).first()[0] or 0
    groups = int(size // GROUP_BYTES) + 1
    doc_id = F.col("doc_id").cast("long")
    docs = documents.select(F.pmod(F.xxhash64(doc_id, F.length(text)), F.lit(groups)).alias("grp"), doc_id.alias("doc_id"), text.alias("text"))
    grouped = docs.groupBy("grp")
    block = (window + 1) // 2

    anchored = _found_elsewhere(grouped.applyInArrow(_probes(block, groups), _SENT), np.uint32)
    windows = grouped.cogroup(anchored.groupBy("grp")).applyInArrow(_extensions(window, block, groups), _SENT)
    repeated = _found_elsewhere(windows, np.uint64)
    return grouped.cogroup(repeated.groupBy("grp")).applyInArrow(_removal(window), _RESULT)


class _Words:
    """The words of a group's documents, one after the other."""

    def __init__(self, table: pa.Table):
        self.ids = table.column("doc_id")
        split = [t.split() for t in utf8(table.column("text"))]
        self.lengths = np.array([len(w) for w in split], np.int64)
        self.ends = np.cumsum(self.lengths)
        self.words = [w for ws in split for w in ws]
        self.hashes = WordHashes().of(self.words, len(self.words))
        self.place = np.arange(len(self.words)) - np.repeat(self.ends - self.lengths, self.lengths)
        self.left = np.repeat(self.lengths, self.lengths) - self.place

    def windows(self, size: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of each window that lies in one document."""
        found = window_hashes(self.hashes, size, seed)
        start = np.flatnonzero(self.left[: len(found)] >= size)
        return start, found[start]


def _sent(bucket: np.ndarray, hashes: np.ndarray, anchor: np.ndarray, group: int) -> pa.Table:
    """Rows for each bucket: its anchor hashes and its other hashes, each at most twice."""
    rows: dict[int, list[bytes]] = {}
    for k, chosen in enumerate((anchor, ~anchor)):
        b, h = bucket[chosen], hashes[chosen]
        order = np.lexsort((h, b))
        b, h = b[order], h[order]
        fresh = np.ones(len(h), bool)
        fresh[2:] = (h[2:] != h[:-2]) | (b[2:] != b[:-2])
        b, h = b[fresh], h[fresh]
        edges = np.flatnonzero(np.diff(b, prepend=-1)).tolist() + [len(b)]
        for lo, hi in zip(edges, edges[1:]):
            rows.setdefault(int(b[lo]), [b"", b""])[k] = h[lo:hi].tobytes()
    return pa.table({"bucket": pa.array(list(rows), pa.int64()), "grp": pa.array([group] * len(rows), pa.int64()), "anchors": pa.array([x[0] for x in rows.values()], pa.binary()), "others": pa.array([x[1] for x in rows.values()], pa.binary())})


def _probe_hashes(found: np.ndarray) -> np.ndarray:
    """The half of an anchor's hash that travels; the other half names its bucket. A chance match only costs a comparison."""
    return (found >> np.uint64(32)).astype(np.uint32)


def _buckets(found: np.ndarray, groups: int) -> np.ndarray:
    return ((found & np.uint64(0xFFFFFFFF)) % np.uint64(groups)).astype(np.int64)


def _probes(block: int, groups: int):
    def run(table: pa.Table) -> pa.Table:
        docs = _Words(table)
        start, found = docs.windows(block)
        return _sent(_buckets(found, groups), _probe_hashes(found), docs.place[start] % block == 0, table.column("grp")[0].as_py())

    return run


def _found_elsewhere(sent: DataFrame, kind: type) -> DataFrame:
    """For each group, those of its hashes that occur twice or more in the corpus, once as an anchor at least."""

    def run(table: pa.Table) -> pa.Table:
        groups, parts = table.column("grp").to_pylist(), []
        for name in ("anchors", "others"):
            parts += [np.frombuffer(x, kind) for x in table.column(name).to_pylist()]
        hashes = np.concatenate(parts)
        anchors = sum(len(x) for x in parts[: len(groups)])
        order = np.argsort(hashes, kind="stable")  # an anchor comes first among its equals
        ranked = hashes[order]
        first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(ranked) else np.empty(0, np.int64)
        size = np.diff(first, append=len(ranked))
        hit = np.zeros(len(hashes), bool)
        hit[order] = np.repeat((size > 1) & (order[first] < anchors), size)
        ends = np.cumsum([len(x) for x in parts])
        out = [(g, x[hit[end - len(x) : end]]) for g, x, end in zip(groups * 2, parts, ends)]
        out = [(g, x.tobytes()) for g, x in out if len(x)]
        return pa.table({"grp": pa.array([x[0] for x in out], pa.int64()), "hashes": pa.array([x[1] for x in out], pa.binary())})

    return sent.groupBy("bucket").applyInArrow(run, _HEARD)


def _heard(table: pa.Table, kind: type) -> np.ndarray:
    return np.unique(np.concatenate([np.empty(0, kind), *(np.frombuffer(x, kind) for x in table.column("hashes").to_pylist())]))


def _among(values: np.ndarray, ranked: np.ndarray) -> np.ndarray:
    if not len(ranked):
        return np.zeros(len(values), bool)
    return ranked[np.minimum(np.searchsorted(ranked, values), len(ranked) - 1)] == values


def _extensions(window: int, block: int, groups: int):
    def run(table: pa.Table, heard: pa.Table) -> pa.Table:
        empty = np.empty(0, np.uint64)
        if not table.num_rows or not heard.num_rows:
            return _sent(empty.astype(np.int64), empty, np.empty(0, bool), 0)
        docs = _Words(table)
        start, found = docs.windows(block)
        hits = np.zeros(len(docs.words) + 1, np.int64)
        hits[start[_among(_probe_hashes(found), _heard(heard, np.uint32))] + 1] = 1
        hits = np.cumsum(hits)
        start, found = docs.windows(window)
        near = hits[start + window - block + 1] > hits[start]
        bucket = docs.windows(window, seed=1)[1][near]
        return _sent(_buckets(bucket, groups), found[near], np.ones(int(near.sum()), bool), table.column("grp")[0].as_py())

    return run


def _removal(window: int):
    def run(table: pa.Table, heard: pa.Table) -> pa.Table:
        docs = _Words(table)
        covered = np.zeros(len(docs.words) + 1, np.int64)
        if heard.num_rows:
            start, found = docs.windows(window)
            start = start[_among(found, _heard(heard, np.uint64))]
            covered[start] += 1
            covered[start + window] -= 1
        kept = np.cumsum(covered)[:-1] == 0
        texts, lo = [], 0
        for hi in docs.ends.tolist():
            texts.append(b" ".join(compress(docs.words[lo:hi], kept[lo:hi].tolist())))
            lo = hi
        total = np.concatenate([[0], np.cumsum(~kept)])
        return pa.table(
            {
                "doc_id": docs.ids,
                "n_words": pa.array(docs.lengths),
                "n_removed": pa.array(total[docs.ends] - total[docs.ends - docs.lengths]),
                "kept_text": pa.array(texts, pa.binary()).cast(pa.string()),
                "kept_sha256": pa.array([sha256(t).hexdigest() for t in texts]),
            }
        )

    return run
