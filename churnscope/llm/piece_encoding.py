"""SentencePiece encoding and decoding of texts of any length, in parallel within a text.

A byte-pair encoding is the only way to cut a text into pieces such that each two
neighbours, encoded alone, stay as they are. That makes encoding a search for the best
path in the max-plus sense: an edge between neighbours weighs 0 if they go together and
minus infinity if not, and one path alone has weight 0.

Such paths can be searched for in parts. A long text is split into chunks at fixed
places. The state at a split is the piece that covers the character before it. Each chunk
tells which states at its end a path reaches from which states at its start (a transfer
matrix over max-plus with weights 0 and minus infinity, kept as its list of zeros). These
matrices are chained in order, which fixes the state at each split, and each chunk then
finds its own pieces between its two states.

The encoding equals that of the SentencePiece library for byte-pair models without
normalisation rules.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.text import Remembered, map_texts

SPACE = "▁"

#: Characters of a chunk of a long text.
CHUNK = 50_000

_PIECES = "pieces array<int>"


def load_vocabulary(spark: SparkSession, model: str | None = None) -> Broadcast:
    """The pieces and scores of a byte-pair model, for all tasks.

    ``model`` is the path of a ``.model`` file; by default ``piece_bpe_32k.model`` in the
    folder that the environment variable ``TOKENIZER_DIR`` names. Only this process reads it.
    """
    from sentencepiece import SentencePieceProcessor

    own = SentencePieceProcessor(model_file=model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = range(own.get_piece_size())
    scores = {own.id_to_piece(i): own.get_score(i) for i in ids if not (own.is_byte(i) or own.is_control(i) or own.is_unknown(i) or own.is_unused(i))}
    merges = {piece: found for piece in scores if (found := _last_merge(piece, scores))}
    normal = {piece: own.piece_to_id(piece) for piece in scores}
    single = [own.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    spelled = [bytes([single.index(i)]) if own.is_byte(i) else b"" if own.is_control(i) or own.is_unknown(i) else own.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
    return spark.sparkContext.broadcast((normal, single, spelled, merges))


def encode_pieces(documents: DataFrame, vocabulary: Broadcast, chunk: int = CHUNK) -> DataFrame:
    """The piece ids of each text.

    ``documents`` needs ``doc_id`` (integer) and ``text``; other columns are ignored. Returns
    ``doc_id, pieces, text_sha256`` for every row. A null text has null pieces, an empty one
    none. Texts of over ``chunk`` characters are encoded by several tasks.
    """
    text = F.col("text").cast("string")
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.sha2(text, 256).alias("text_sha256"))
    long = F.coalesce(F.length("text") > chunk, F.lit(False))
    whole = map_texts(docs.where(~long), _whole(vocabulary), f"doc_id long, {_PIECES}, text_sha256 string")

    parts = map_texts(docs.where(long).select("text", "text_sha256"), _split(chunk), "text_sha256 string, part int, parts int, before string, body string, after string")
    parts = parts.repartition("text_sha256", "part").dropDuplicates(["text_sha256", "part"])
    states = map_texts(parts, _transfers(vocabulary), "text_sha256 string, part int, froms array<int>, tos array<int>").groupBy("text_sha256").applyInArrow(_chained, "text_sha256 string, part int, entry int, exit int")
    traced = map_texts(parts.join(states, ["text_sha256", "part"]), _traced(vocabulary), f"text_sha256 string, part int, {_PIECES}")
    joined = traced.groupBy("text_sha256").agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("part", "pieces"))), lambda x: x["pieces"])).alias("pieces"))
    return whole.unionByName(docs.where(long).select("doc_id", "text_sha256").join(joined, "text_sha256").select("doc_id", "pieces", "text_sha256"))


def decode_pieces(encoded: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """The columns of ``encoded`` with ``text``, spelled from its column ``pieces``; null for null."""
    columns = [f for f in encoded.schema if f.name != "text"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns) + ", text string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = pa.array(vocabulary.value[2], pa.large_binary())
        for batch in batches:
            pieces = batch.column("pieces")
            bounds = np.asarray(pieces.offsets)
            taken = spelled.take(pieces.values[bounds[0] : bounds[-1]])
            data, ends = taken.buffers()[2], np.frombuffer(taken.buffers()[1], np.int64, len(taken) + 1)
            spans = ends[bounds - bounds[0]].tolist()
            data = memoryview(data) if data else memoryview(b"")
            texts = [None if gone else bytes(data[lo:hi])[1:].decode("utf-8", "replace") for lo, hi, gone in zip(spans, spans[1:], pieces.is_null().to_pylist())]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in columns), pa.array(texts, pa.string())], names=[*(f.name for f in columns), "text"])

    return map_texts(encoded.select(*(f.name for f in columns)), run, schema)


def _last_merge(piece: str, scores: dict[str, float]) -> tuple[float, str, str] | None:
    """Turn, left and right part of the merge that makes a piece; None if merging, best score first, doesn't lead to it."""
    parts = list(piece)
    while len(parts) > 2:
        best = max(((scores[a + b], -k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in scores), default=None)
        if best is None:
            return None
        k = -best[1]
        parts[k : k + 2] = [parts[k] + parts[k + 1]]
    return (-scores[piece], *parts) if len(parts) == 2 else None


class _Neighbours(Remembered):
    """Whether two pieces stay as they are beside each other."""

    def __init__(self, merges: dict[str, tuple[float, str, str]]):
        super().__init__()
        self.merges = merges

    def value_of(self, pair: tuple[str, str]) -> bool:
        """Undo the merges on both sides of the seam, last one first: at no time may the parts at the seam have merged before the merge that was next."""
        a, b = pair
        never = (float("-inf"), "", "")
        following = float("inf")
        while True:
            joined = self.merges.get(a + b)
            if joined and joined[0] < following:
                return False
            on_left, on_right = self.merges.get(a, never), self.merges.get(b, never)
            if not on_left[1] and not on_right[1]:
                return True
            if on_left[0] > on_right[0]:
                following, a = on_left[0], on_left[2]
            else:  # of equal merges the left one comes first, and the seam is left of this one
                following, b = on_right[0] + 0.5, on_right[1]


class _Starts(Remembered):
    """Pieces that a text can start with, longest first, by its first four letters. Longer ones may not go on like the text."""

    def __init__(self, merges: dict[str, tuple[float, str, str]]):
        super().__init__()
        self.merges = merges
        self.longer: dict[str, list[str]] = {}
        for piece in sorted(merges, key=len, reverse=True):
            if len(piece) > 4:
                self.longer.setdefault(piece[:4], []).append(piece)

    def value_of(self, head: str) -> tuple[str, ...]:
        own = [head[:n] for n in range(len(head), 1, -1) if head[:n] in self.merges]
        return (*self.longer.get(head, ()), *own, head[0])


class Lattice:
    """Pieces that can follow each other.

    ``merges`` has, for each piece of two or more characters, its place in the order of
    merging and its two parts.
    """

    def __init__(self, normal: dict[str, int], single: list[int], _, merges: dict[str, tuple[float, str, str]]):
        self.normal, self.single, self.merges = normal, single, merges
        self.longest = max(map(len, merges))
        self.together = _Neighbours(self.merges)
        self.starts = _Starts(self.merges)

    def fits(self, a: str, b: str) -> bool:
        """Whether two pieces stay as they are beside each other."""
        return self.together[a, b]

    def is_piece(self, text: str) -> bool:
        """Whether the text is one piece: reached by merging, or one character."""
        return len(text) == 1 or text in self.merges

    def paths(self, text: str, start: int, first: str, end: int) -> dict[int, str]:
        """From a piece that ends at ``start``: the last piece of the path to each place up to ``end``, and beyond it for pieces that begin before."""
        last = {start: first}
        for at in range(start + 1, min(len(text), end + self.longest - 1) + 1):
            for lo in range(max(start, at - self.longest), min(at, end)):
                if lo in last and self.is_piece(piece := text[lo:at]) and (not last[lo] or self.fits(last[lo], piece)):
                    last[at] = piece
                    break
        return last

    def covering(self, text: str, cut: int) -> list[tuple[int, int]]:
        """Start and end of all pieces that cover the character before ``cut``."""
        return [(lo, hi) for lo in range(max(0, cut - self.longest), cut) for hi in range(cut, min(len(text), lo + self.longest) + 1) if self.is_piece(text[lo:hi])]

    def traced(self, text: str, start: int, first: str, end: int) -> list[str]:
        """The pieces between a piece that ends at ``start`` and the place ``end``.

        Tries the longest piece first. One path at most leads to a place, so a place that
        led nowhere is not tried again.
        """
        out, at, last, together, starts = [], start, first, self.together, self.starts
        most, dead = end, set()
        while at < end:
            for piece in starts[text[at : at + 4]]:
                to = at + len(piece)
                if to <= most and text.startswith(piece, at) and to not in dead and (not last or together[last, piece]):
                    out.append(piece)
                    at, last, most = to, piece, end
                    break
            else:
                dead.add(at)
                most = at - 1
                at -= len(out.pop())
                last = out[-1] if out else first
        return out

    def packed(self, pieces: list[str]) -> bytes:
        """Piece ids as 32-bit integers; a character outside the vocabulary is spelled in bytes."""
        normal = self.normal
        try:
            ids = [normal[piece] for piece in pieces]
        except KeyError:
            ids = [i for piece in pieces for i in ([normal[piece]] if piece in normal else [self.single[b] for b in piece.encode()])]
        return array("i", ids).tobytes()


class _Encoded(Remembered):
    """Packed ids of words, each with the spaces before it. No piece has a space after another character, so words are encoded alone."""

    def __init__(self, lattice: Lattice):
        super().__init__()
        self.lattice = lattice

    def value_of(self, word: str) -> bytes:
        text = SPACE + word
        return self.lattice.packed(self.lattice.traced(text, 0, "", len(text)))


def _words(text: str) -> list[str]:
    """The text's words without the one space before each; further spaces stay with the next word."""
    words = text.replace(SPACE, " ").split(" ")
    if "" not in words:
        return words
    out, spaces = [], 0
    for word in words:
        if word:
            out.append(SPACE * spaces + word)
            spaces = 0
        else:
            spaces += 1
    return out + [SPACE * (spaces - 1)] * (spaces > 0)


def _lists(packed: list[bytes | None]) -> pa.ListArray:
    ends = np.cumsum([0, *(len(x or b"") // 4 for x in packed)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(x or b"" for x in packed), np.int32)), mask=pa.array([x is None for x in packed]))


def _whole(vocabulary: Broadcast) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Encoded(Lattice(*vocabulary.value))
        for batch in batches:
            packed = [None if t is None else b"".join(map(words.__getitem__, _words(t))) if t else b"" for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _lists(packed), batch.column("text_sha256")], names=["doc_id", "pieces", "text_sha256"])

    return run


def _split(chunk: int) -> Callable:
    """Chunks with a little text of their neighbours, as much as a piece can reach."""
    reach = 64

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, key in zip(batch.column("text").to_pylist(), batch.column("text_sha256").to_pylist()):
                text = SPACE + text.replace(" ", SPACE)
                starts = range(0, len(text), chunk)
                for part, lo in enumerate(starts):
                    row = {"text_sha256": key, "part": part, "parts": len(starts), "before": text[max(0, lo - reach) : lo], "body": text[lo : lo + chunk], "after": text[lo + chunk : lo + chunk + reach]}
                    yield pa.RecordBatch.from_pylist([row], pa.schema([("text_sha256", pa.string()), ("part", pa.int32()), ("parts", pa.int32()), ("before", pa.string()), ("body", pa.string()), ("after", pa.string())]))

    return run


#: A state is how far its piece starts before a split, times this, plus how far it ends behind it.
_REACH = 64


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, str, int, int]]:
    """Each chunk's row, with its text and neighbours in one and the chunk's start and end in it."""
    for batch in batches:
        for row in batch.to_pylist():
            lo = len(row["before"])
            yield row, row["before"] + row["body"] + row["after"], lo, lo + len(row["body"])


def _edge(text: str, lo: int, hi: int, step: int) -> int | None:
    """The first (or with step -1 the last) start of a word within a chunk: no piece crosses it."""
    places = range(max(lo, 1), hi) if step > 0 else range(hi - 1, max(lo, 1) - 1, -1)
    return next((k for k in places if text[k] == SPACE != text[k - 1]), None)


def _transfers(vocabulary: Broadcast) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(*vocabulary.value)
        for row, text, lo, hi in _rows(batches):
            first, last = _edge(text, lo, hi, 1), _edge(text, lo, hi, -1)
            entries = [(lo, lo)] if not row["part"] else lattice.covering(text, lo)
            exits = lattice.covering(text, hi)
            behind = None if last is None else lattice.paths(text, last, "", hi)
            froms, tos = [], []
            for start, end in entries:
                state = (lo - start) * _REACH + end - lo
                if end >= hi:
                    reached = [(start, end)]
                elif first is None:
                    ahead = lattice.paths(text, end, text[start:end], hi)
                    reached = [(a, b) for a, b in exits if ahead.get(b) == text[a:b]]
                elif end <= first and first in lattice.paths(text, end, text[start:end], first):
                    reached = [(a, b) for a, b in exits if behind.get(b) == text[a:b]]
                else:
                    reached = []
                for a, b in reached:
                    if row["part"] < row["parts"] - 1 or b == hi:
                        froms.append(state)
                        tos.append((hi - a) * _REACH + b - hi)
            yield pa.RecordBatch.from_arrays([pa.array([row["text_sha256"]]), pa.array([row["part"]], pa.int32()), pa.array([froms], pa.list_(pa.int32())), pa.array([tos], pa.list_(pa.int32()))], names=["text_sha256", "part", "froms", "tos"])

    return run


def _chained(table: pa.Table) -> pa.Table:
    """The state before and behind each chunk of one text: reached from its start and leading to its end."""
    rows = sorted(table.to_pylist(), key=lambda r: r["part"])
    ahead = [{0}]
    for row in rows:
        ahead.append({b for a, b in zip(row["froms"], row["tos"]) if a in ahead[-1]})
    states = [min(ahead[-1])]
    for row, reached in zip(rows[::-1], ahead[-2::-1]):
        states.append(next(a for a, b in zip(row["froms"], row["tos"]) if b == states[-1] and a in reached))
    states = states[::-1]
    return pa.table({"text_sha256": [r["text_sha256"] for r in rows], "part": pa.array([r["part"] for r in rows], pa.int32()), "entry": pa.array(states[:-1], pa.int32()), "exit": pa.array(states[1:], pa.int32())})


def _traced(vocabulary: Broadcast) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(*vocabulary.value)
        for row, text, lo, hi in _rows(batches):
            start, end = lo - row["entry"] // _REACH, lo + row["entry"] % _REACH
            to = hi + row["exit"] % _REACH  # a piece belongs to the chunk in which it starts
            pieces = lattice.traced(text, end, text[start:end], to) if end < to else []
            yield pa.RecordBatch.from_arrays([pa.array([row["text_sha256"]]), pa.array([row["part"]], pa.int32()), _lists([lattice.packed(pieces)])], names=["text_sha256", "part", "pieces"])

    return run
