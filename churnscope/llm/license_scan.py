"""License notices in texts: stock phrases, and whole notices of which some words may differ.

Notices are found by an exact set-similarity join. A text block is a run of as many words as
the notice has, and it matches if it holds enough of the notice's distinct words. Words are
ordered by how often the whole corpus has them, rarest first. A block can only match if it has
one of the notice's first words in that order (prefix filter) and enough words in all (length
filter), and if enough may follow after the first one shared (positional filter). What passes
these filters is counted exactly, for all blocks of a text at once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.text import PLAIN, map_texts, utf8

#: Phrases that name a license wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Opening words of well-known license notices.
NOTICES = {
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"],
    "apache": ["you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "gpl": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"],
    "lgpl": ["under the terms of the GNU Lesser General Public License"],
    "agpl": ["under the terms of the GNU Affero General Public License"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License"],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "unlicense": ["This is free and unencumbered software released into the public domain"],
    "cc0": ["dedicated to the public domain under CC0", "Creative Commons CC0 1.0 Universal"],
    "cc-by": ["licensed under CC BY", "licensed under a Creative Commons Attribution"],
    "cc-by-sa": ["licensed under CC BY-SA", "licensed under a Creative Commons Attribution-ShareAlike"],
    "cc-by-nd": ["licensed under CC BY-ND", "licensed under a Creative Commons Attribution-NoDerivatives"],
    "cc-by-nc": ["licensed under CC BY-NC", "licensed under a Creative Commons Attribution-NonCommercial"],
    "cc-by-nc-sa": ["licensed under CC BY-NC-SA", "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike"],
    "cc-by-nc-nd": ["licensed under CC BY-NC-ND", "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives"],
}

#: Lower-cases A to Z and puts a space for every ASCII character that is neither letter nor digit.
_PLAIN = bytes(int(c) or 32 for c in PLAIN)

_NOTICE = "struct<label: string, first_word: bigint, share: double, blocks: bigint>"
_RESULT = f"doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, notices array<{_NOTICE}>"
_NOTICES_TYPE = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("share", pa.float64()), ("blocks", pa.int64())]))


class Notice(NamedTuple):
    label: str
    #: The distinct words as places in the order of frequency, ascending.
    ranks: np.ndarray
    #: Words of a text block.
    length: int
    #: Distinct words that a block must share.
    needed: int


def find_licenses(documents: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES, share: float = 0.9) -> DataFrame:
    """List the licenses that each document names.

    ``documents`` needs ``doc_id`` (integer) and ``text``; other columns are ignored. ``notices``
    has texts by label; a block of a document matches if it holds ``share`` of a notice's distinct
    words. Every place of a notice counts, unless it lies within a longer notice. Words are runs of letters, digits and
    characters beyond ASCII, with A to Z lower-cased.

    Returns a row for every row: ``doc_id``; ``n_words``; ``n_base``, the places of ``PHRASES``;
    ``first_word`` and ``last_word``, the first and last of these places, counted in words from 0;
    ``base_labels`` of these phrases and ``labels`` of phrases and notices, sorted and
    comma-joined; ``score``, 1 for a phrase and else the best notice's share; and ``notices``, all
    places of notices. Blocks that match and overlap are one place: ``first_word`` and ``share`` are
    those of the best, ``blocks`` is their number. A null text is empty and has neither places nor labels.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = [(label, _words(text.encode())) for label, own in notices.items() for text in own]
    phrases = [(label, _words(phrase.encode())) for phrase, label in PHRASES.items()]
    words = sorted({w for _, own in texts + phrases for w in own})
    counts = map_texts(docs.select("text"), _frequencies(words), "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    often = {r.word: r.n for r in counts}
    order = {words[k]: rank for rank, k in enumerate(sorted(range(len(words)), key=lambda k: (often.get(k, 0), k)))}
    known = []
    for label, own in texts:
        ranks = np.array(sorted({order[w] for w in own}))
        known.append(Notice(label, ranks, len(own), math.ceil(share * len(ranks) - 1e-9)))
    named = [(label, [order[w] for w in own]) for label, own in phrases]
    return map_texts(docs, _scan(order, known, named), _RESULT)


def _words(text: bytes) -> list[bytes]:
    return text.translate(_PLAIN).split()


def _ranked(words: list[bytes], order: dict[bytes, int]) -> np.ndarray:
    """Each word's place in the order; -1 for words that no notice has."""
    return np.fromiter((order.get(w, -1) for w in words), np.int64, len(words))


def _frequencies(words: list[bytes]) -> Callable:
    """How often the texts have each of the words, which are given by number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, total = {w: k for k, w in enumerate(words)}, np.zeros(len(words) + 1, np.int64)
        for batch in batches:
            for text in utf8(batch.column("text")):
                total += np.bincount(_ranked(_words(text), number) + 1, minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(words)), pa.int32()), pa.array(total[1:])], names=["word", "n"])

    return run


def _scan(order: dict[bytes, int], notices: list[Notice], phrases: list[tuple[str, list[int]]]) -> Callable:
    first_words: dict[int, list[tuple[int, int]]] = {}
    for k, notice in enumerate(notices):
        for place, rank in enumerate(notice.ranks[: len(notice.ranks) - notice.needed + 1].tolist()):
            first_words.setdefault(rank, []).append((k, place))

    def row(text: bytes) -> tuple:
        words = _words(text)
        ranks = _ranked(words, order)
        held = np.unique(ranks[ranks >= 0])
        places = [(at, label) for label, phrase in phrases for at in phrase_places(ranks, phrase)]
        likely = [notices[k] for k in candidates(held, notices, first_words)]
        found = [(n, matching_places(ranks, n)) for n in likely if best_block(ranks, n)[1] >= n.needed]
        outer = [(n, place) for n, places_of in found for place in places_of[~_within_longer(places_of[:, 0], n, found)].tolist()]
        base = {label for _, label in places}
        blocks = [{"label": n.label, "first_word": start, "share": shared / len(n.ranks), "blocks": number} for n, (start, shared, number) in outer]
        score = 1.0 if base else max((b["share"] for b in blocks), default=0.0)
        starts = [at for at, _ in places]
        return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)), ",".join(sorted(base | {b["label"] for b in blocks})), score, blocks

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [*[pa.int64()] * 4, *[pa.string()] * 2, pa.float64(), _NOTICES_TYPE]
        names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "notices"]
        for batch in batches:
            rows = [row(text) for text in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array([r[i] for r in rows], t) for i, t in enumerate(types))], names=["doc_id", *names])

    return run


def phrase_places(ranks: np.ndarray, phrase: list[int]) -> list[int]:
    """Where the words of a phrase stand one after the other."""
    at = np.flatnonzero(ranks[: max(len(ranks) - len(phrase) + 1, 0)] == phrase[0])
    for k, rank in enumerate(phrase[1:], 1):
        at = at[ranks[at + k] == rank]
    return at.tolist()


def candidates(held: np.ndarray, notices: list[Notice], first_words: dict[int, list[tuple[int, int]]]) -> list[int]:
    """Notices that may share enough with a text whose known distinct words are ``held``, ascending."""
    out, seen = [], set()
    for at, rank in enumerate(held.tolist()):
        for k, place in first_words.get(rank, ()):
            if k not in seen:
                seen.add(k)
                # Neither side has shared a rarer word, so only what follows can add to this one.
                if min(len(notices[k].ranks) - place, len(held) - at) >= notices[k].needed:
                    out.append(k)
    return out


def shared_words(ranks: np.ndarray, notice: Notice) -> np.ndarray:
    """How many distinct words each text block shares with the notice, by the block's start.

    A word adds one to all blocks that hold it but not its last occurrence before.
    """
    at = np.flatnonzero(np.isin(ranks, notice.ranks))
    by_word = np.argsort(ranks[at], kind="stable")
    before = np.full(len(at), -1)
    same = ranks[at[by_word[1:]]] == ranks[at[by_word[:-1]]]
    before[by_word[1:][same]] = at[by_word[:-1][same]]
    change = np.zeros(len(ranks) + 1, np.int64)
    np.add.at(change, np.maximum(np.maximum(before, at - notice.length) + 1, 0), 1)
    np.add.at(change, at + 1, -1)
    return np.cumsum(change)


def best_block(ranks: np.ndarray, notice: Notice) -> tuple[int, int]:
    """Start of the first text block that shares most distinct words with the notice, and how many."""
    shared = shared_words(ranks, notice)
    start = int(shared.argmax())
    return start, int(shared[start])


def matching_places(ranks: np.ndarray, notice: Notice) -> np.ndarray:
    """All places where blocks share enough with the notice: rows of the best block's start, its shared words and the number of blocks.

    A place is the best of the blocks that overlap the next one that matches, and takes in all that overlap it.
    """
    shared = shared_words(ranks, notice)
    starts, out, k = np.flatnonzero(shared >= notice.needed), [], 0
    while k < len(starts):
        overlapping = starts[k : np.searchsorted(starts, starts[k] + notice.length)]
        best = overlapping[shared[overlapping].argmax()]
        following = int(np.searchsorted(starts, best + notice.length))
        out.append((best, shared[best], following - k))
        k = following
    return np.array(out, np.int64).reshape(-1, 3)


def _within_longer(starts: np.ndarray, notice: Notice, found: list[tuple[Notice, np.ndarray]]) -> np.ndarray:
    """Which blocks of the notice lie within a place of a longer notice."""
    inside = np.zeros(len(starts), bool)
    for longer, places in found:
        if longer.length > notice.length:
            # Places of one notice don't overlap, so only the last one up to a start can hold the block.
            last = np.searchsorted(places[:, 0], starts, "right") - 1
            inside |= (last >= 0) & (starts + notice.length <= places[last, 0] + longer.length)
    return inside
