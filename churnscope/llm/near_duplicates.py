"""Near-duplicate documents: SuperMinHash signatures, banding, verification and union-find.

SuperMinHash gives each element of a set one slot of a random permutation after the
other, with ranks that rise by one each time. Slots so fill evenly, which lowers the
variance of a signature, and a set is done as soon as every slot holds a lower rank than
the next one could bring.

Documents whose signatures agree in a band are compared on their full shingle sets.
First all documents of a bucket are compared with one of them, which joins most of a large
group. What this leaves apart is compared in blocks of documents, whose rows hold only the
links found, so no link between two groups is lost and pairs are never listed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.components import smallest_reachable
from churnscope.llm.text import WordHashes, map_texts, maybe_having, mixed, salted, utf8, window_hashes
from churnscope.plans.workspace import ensure_checkpoint_dir

#: 40 bands of 6 slots miss a pair of similarity 0.8 once in 190,000 times.
BANDS, ROWS = 40, 6

#: Pairs left for each entry in buckets, up to which they are compared in blocks; beyond, another turn with one document a bucket pays.
MANY = 100

#: Shingles, and 100 for each document, that a block holds about; and elements compared at once.
BLOCK, COLUMNS = 40_000, 4096

#: Elements whose permutations are held in memory at once.
ELEMENTS = 60_000

_ASCII_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def near_duplicate_groups(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles overlap by ``percent`` or more.

    ``documents`` needs a unique ``doc_id`` (integer) and ``text``; other columns are
    ignored. Letters A to Z are lower-cased. A text with fewer words than a shingle is
    one shingle; a null text or one without words has none and is linked with nothing.

    Returns ``doc_id, n_shingles, component_id, kept`` for every row. ``component_id`` is
    the smallest ``doc_id`` that links lead to, and ``kept`` marks that document. A row
    with a null ``doc_id`` is kept with a null ``component_id``.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = map_texts(docs, _sketch(shingle), "doc_id long, n_shingles long, set_key binary, bands array<long>").checkpoint()
    copies = sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_key").agg(F.min("doc_id").alias("copy_of"))
    distinct = copies.join(sketches.select("doc_id", "n_shingles", "bands"), F.col("copy_of") == F.col("doc_id"))
    members = distinct.select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = _different_buckets(maybe_having(members, shared, "bucket").checkpoint()).checkpoint()
    roots = _linked(members, docs, shingle, percent)
    classes = copies.join(roots, F.col("copy_of") == F.col("node"), "left").select("set_key", F.coalesce("root", "copy_of").alias("component"))
    own = F.coalesce("component", "doc_id").alias("component_id")
    return sketches.join(classes, "set_key", "left").select("doc_id", "n_shingles", own).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _different_buckets(members: DataFrame) -> DataFrame:
    """``members`` of buckets with several documents, and of one bucket out of all that hold the same: others add no pair.

    Two hashes of its documents' ids stand for a bucket's content.
    """
    ids = [F.bit_xor(F.xxhash64("doc_id", F.lit(k))).alias(f"ids_{k}") for k in (1, 2)]
    contents = members.groupBy("bucket").agg(F.count("*").alias("n"), *ids).where("n > 1")
    return members.join(contents.groupBy("n", "ids_1", "ids_2").agg(F.min("bucket").alias("bucket")).select("bucket"), "bucket", "left_semi")


def _linked(members: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``node, root`` of all documents that confirmed pairs of the buckets join."""
    session = members.sparkSession
    roots, links = session.createDataFrame([], "node long, root long"), session.createDataFrame([], "a long, b long")
    most, turn, gained = MANY * members.count(), 0, True
    while True:
        now = members.join(roots, F.col("doc_id") == F.col("node"), "left").select("bucket", "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("root"))
        by_root = now.groupBy("bucket", "root").agg(F.count("*").alias("n"))
        pairs_left = ((F.sum("n") ** 2 - F.sum(F.col("n") ** 2)) / 2).alias("pairs")
        groups = by_root.groupBy("bucket").agg(pairs_left, F.max_by("root", F.struct("n", "root")).alias("main")).where("pairs > 0").checkpoint()
        left = groups.agg(F.sum("pairs")).first()[0]
        if not left:
            return smallest_reachable(links)
        open_ = now.join(groups.select("bucket", "main"), "bucket").checkpoint()
        last = turn > 0 and (left <= most or not gained)
        if last:
            found = _links_between_blocks(open_, docs, shingle, percent).checkpoint()
        else:
            pivot = F.min_by(F.struct(F.col("doc_id").alias("other"), F.col("root").alias("other_root")), F.xxhash64("doc_id", F.lit(turn)))
            pivots = open_.groupBy("bucket").agg(pivot.alias("pivot")).select("bucket", "pivot.*")
            pairs = open_.join(pivots, "bucket").where("root <> other_root").select(F.greatest("doc_id", "other").alias("a"), F.least("doc_id", "other").alias("b")).distinct()
            found = _confirmed(pairs, docs, _overlap(shingle, percent)).checkpoint()
        gained = not found.isEmpty()
        if gained or last:
            links = links.union(found)
            # Until the end, roots only spare comparisons; one turn finds most of them.
            roots = smallest_reachable(links, None if last else 1)
        if last:
            return roots
        turn += 1


def _links_between_blocks(entries: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links ``a, b`` that join documents of a bucket with different roots.

    The documents of a bucket are dealt to blocks of bounded size, and each task row compares
    two blocks, so neither a task nor a row grows with the bucket. Documents that have the
    bucket's most frequent root are compared with the others only. Blocks hold sets of like
    size, because sets whose sizes differ by more than ``percent`` allows can't be linked.
    """
    place = ["bucket", "joined", "level"]
    level = F.floor(F.log("n_shingles") / (math.log(100 / percent) + 1e-6))
    placed = entries.select("bucket", (F.col("root") == F.col("main")).alias("joined"), level.alias("level"), "doc_id", "root", "n_shingles")
    loads = placed.groupBy(place).agg(F.ceil(F.sum(F.col("n_shingles") + 100) / BLOCK).alias("parts"))
    near = loads.where("not joined").select("bucket", F.explode(F.sequence(F.col("level") - 1, F.col("level") + 1)).alias("level")).distinct()
    loads = loads.join(near, ["bucket", "level"], "left_semi").checkpoint()

    ids = loads.select(*place, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    first, second = (ids.select("bucket", *(F.col(c).alias(f"{c}_{side}") for c in ("joined", "level", "part"))) for side in "ab")
    once = F.col("joined_b") | (F.struct("level_a", "part_a") <= F.struct("level_b", "part_b"))
    meetings = first.where("not joined_a").join(second, "bucket").where((F.abs(F.col("level_a") - F.col("level_b")) <= 1) & once)

    dealt = placed.join(loads, place).select(*place, F.pmod(F.xxhash64("doc_id"), "parts").alias("part"), "doc_id", "root")
    texts = maybe_having(docs, dealt.select("doc_id"), "doc_id")
    sets = map_texts(texts, _sets(shingle), "doc_id long, hashes binary")
    blocks = dealt.join(sets, "doc_id").groupBy(*place, "part").agg(F.collect_list(F.struct("doc_id", "root", "hashes")).alias("docs"))
    for side in "ab":
        named = blocks.select("bucket", *(F.col(c).alias(f"{c}_{side}") for c in ("joined", "level", "part")), F.col("docs").alias(f"docs_{side}"))
        meetings = meetings.join(named, ["bucket", f"joined_{side}", f"level_{side}", f"part_{side}"])
    return map_texts(meetings.select("docs_a", "docs_b"), _links_of_blocks(percent), "a long, b long").distinct()


def _sets(size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordHashes()
        for batch in batches:
            sets = [_shingles(text, size, cache).tobytes() for text in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], names=["doc_id", "hashes"])

    return run


def _links_of_blocks(percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in zip(batch.column("docs_a"), batch.column("docs_b")):
                (ids_a, roots_a, sets_a), (ids_b, roots_b, sets_b) = _columns(a), _columns(b)
                same = shared_elements(sets_a, sets_b)
                sizes = np.add.outer([len(s) for s in sets_a], [len(s) for s in sets_b])
                i, j = np.nonzero((100 * same >= percent * (sizes - same)) & (same > 0) & (roots_a[:, None] != roots_b))
                # One link for each two roots joins as much as all of them.
                _, one = np.unique(np.stack([roots_a[i], roots_b[j]]), axis=1, return_index=True)
                ends = np.stack([ids_a[i[one]], ids_b[j[one]]])
                yield pa.RecordBatch.from_arrays([pa.array(ends.max(axis=0)), pa.array(ends.min(axis=0))], names=["a", "b"])

    return run


def _columns(block: pa.ListScalar) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    ids, roots, hashes = block.values.flatten()
    return ids.to_numpy(), roots.to_numpy(), [np.frombuffer(x, np.uint64) for x in hashes.to_pylist()]


def shared_elements(these: list[np.ndarray], those: list[np.ndarray]) -> np.ndarray:
    """How many elements each of ``these`` sets shares with each of ``those``.

    A product of membership matrices, some of the common elements at a time.
    """
    all_these, all_those = np.concatenate(these), np.concatenate(those)
    common = np.intersect1d(all_these, all_those)
    out = np.zeros((len(these), len(those)), np.int64)
    sides = []
    for sets, elements in ((these, all_these), (those, all_those)):
        at = np.minimum(np.searchsorted(common, elements), max(len(common) - 1, 0))
        known = common[at] == elements if len(common) else np.zeros(len(elements), bool)
        sides.append((len(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])[known], at[known]))
    for start in range(0, len(common), COLUMNS):
        matrices = []
        for n, owner, at in sides:
            here = (at >= start) & (at < start + COLUMNS)
            matrix = np.zeros((n, COLUMNS), np.float32)
            matrix[owner[here], at[here] - start] = 1
            matrices.append(matrix)
        out += (matrices[0] @ matrices[1].T).astype(np.int64)
    return out


def _confirmed(pairs: DataFrame, docs: DataFrame, overlap: Callable) -> DataFrame:
    """Those of the pairs whose full sets overlap enough."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    texts = maybe_having(docs, needed, "doc_id")
    with_a = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    both = with_a.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return map_texts(both.select("a", "b", "text_a", "text_b"), overlap, "a long, b long")


def _shingles(text: bytes, size: int, cache: WordHashes) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles."""
    words = text.translate(_ASCII_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(window_hashes(cache.of(words, len(words)), min(size, len(words)), seed=min(size, len(words))))


def _overlap(size: int, percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordHashes()
        last, b = None, np.empty(0, np.uint64)
        for batch in batches:
            keep = []
            for text_a, text_b in zip(utf8(batch.column("text_a")), utf8(batch.column("text_b"))):
                if text_b != last:  # rows come ordered by b
                    last, b = text_b, _shingles(text_b, size, cache)
                a = _shingles(text_a, size, cache)
                if min(len(a), len(b)) * 100 < percent * max(len(a), len(b)):
                    keep.append(False)
                    continue
                both = np.sort(np.concatenate([a, b]))
                same = int((both[1:] == both[:-1]).sum())
                keep.append(100 * same >= percent * (len(both) - same) and same > 0)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _sketch(size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordHashes()
        for batch in batches:
            sets = [_shingles(text, size, cache) for text in utf8(batch.column("text"))]
            bands, waiting, held = np.zeros((len(sets), BANDS), np.int64), [], 0
            for k, s in enumerate(sets):
                if len(s):
                    waiting.append(k)
                    held += len(s)
                if waiting and (held >= ELEMENTS or k == len(sets) - 1):
                    bands[waiting] = band_keys(super_minhash([sets[i] for i in waiting], BANDS * ROWS))
                    waiting, held = [], 0
            if waiting:
                bands[waiting] = band_keys(super_minhash([sets[i] for i in waiting], BANDS * ROWS))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * BANDS, pa.int32()), pa.array(bands.ravel())),
                ],
                names=["doc_id", "n_shingles", "set_key", "bands"],
            )

    return run


def super_minhash(sets: list[np.ndarray], slots: int) -> np.ndarray:
    """A signature of ``slots`` values (at most 255) for each non-empty set of 64-bit hashes.

    In turn j an element draws a rank between j and j + 1 and the j-th place of its own
    random permutation of the slots. A slot keeps its lowest rank. Sets leave once all
    their slots are filled, since later ranks are higher.
    """
    sizes = np.array([len(s) for s in sets])
    elements, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    out = np.full((len(sets), slots), np.iinfo(np.uint64).max, np.uint64)
    flat, places = out.reshape(-1), None
    for turn in range(slots):
        drawn = mixed(salted(elements, turn + 1))
        pick = turn + ((drawn & np.uint64(0xFFFFFFFF)) * np.uint64(slots - turn) >> np.uint64(32)).astype(np.int64)
        if turn == 0:
            slot = pick
        else:
            rows = np.arange(len(elements))
            slot = places[rows, pick].astype(np.int64)
            places[rows, pick] = places[:, turn]
        rank = (np.uint64(turn) << np.uint64(56)) | (mixed(drawn) >> np.uint64(8))
        np.minimum.at(flat, owner * slots + slot, rank)
        open_ = (out == np.iinfo(np.uint64).max).any(axis=1)
        if not open_.any():
            break
        stay = open_[owner]
        if turn == 0:
            elements, owner, pick = elements[stay], owner[stay], pick[stay]
            places = np.tile(np.arange(slots, dtype=np.uint8), (len(elements), 1))
            places[np.arange(len(elements)), pick] = 0
        elif not stay.all():
            elements, owner, places = elements[stay], owner[stay], places[stay]
    return out


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band; equal if and only if all its slots are, but for chance."""
    parts = signatures.reshape(len(signatures), BANDS, ROWS)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2])
    for k in range(ROWS):
        key = mixed(salted(key, k + 1)) + parts[:, :, k]
    return mixed(key).view(np.int64)
