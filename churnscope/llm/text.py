"""Words, hashes and table access shared by the text operators.

Words are maximal runs of characters other than space, tab, line feed, vertical
tab, form feed and carriage return. ``bytes.split()`` splits UTF-8 text exactly so.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.plans.workspace import ensure_checkpoint_dir

#: Bits of a filter of keys, which so takes 8 MB at most.
FILTER_BITS = 1 << 26

#: Rows labelled for training; the rest are held out to measure a classifier.
FOLDS = 5

#: Bytes that a task remembers about words, at most.
CACHED_BYTES = 64_000_000

_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_STEP = 0x9E3779B97F4A7C15


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def is_held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fold that no classifier learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """``text, label`` of at most ``limit`` labelled documents outside the held-out fold.

    Which ones depends on a hash of their ids alone. Their ids fit into one broadcast.
    """
    doc_id = F.col("doc_id").cast("long")
    known = labels.select(doc_id.alias("doc_id"), F.col(label).cast("int").alias("label")).where(F.col("label").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    chosen = known.groupBy("doc_id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    docs = documents.select(doc_id.alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.join(F.broadcast(chosen), "doc_id").select("text", "label")


def maybe_having(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """All ``rows`` whose integer ``key`` is in ``keys``, and few others; none is shuffled."""
    return _marked(rows, keys, key).where("maybe_known").drop("maybe_known")


def lacking(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` whose integer ``key`` is null or not in ``keys``; few others than those in ``keys`` are shuffled."""
    ensure_checkpoint_dir(keys.sparkSession)
    keys = keys.select(F.col(key).cast("long").alias(key)).checkpoint()
    marked = _marked(rows, keys, key)
    return marked.where("not maybe_known").union(marked.where("maybe_known").join(keys, key, "left_anti").select(marked.columns)).drop("maybe_known")


def _marked(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``maybe_known``, which is false only where ``key`` is not in ``keys``.

    Each key sets the bit of its hash in a bitmap. Its size is bounded, so it can be broadcast
    however many keys there are; with more keys, more rows are marked for nothing.
    """
    place = F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(FILTER_BITS))
    page, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    pages = keys.groupBy(page.alias("filter_page")).agg(F.bitmap_construct_agg(bit).alias("filter_bits"))
    byte = F.conv(F.hex(F.substring("filter_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    known = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    return rows.join(F.broadcast(pages), page == F.col("filter_page"), "left").withColumn("maybe_known", known).drop("filter_page", "filter_bits")


def utf8(column: pa.ChunkedArray | pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes; null becomes empty."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def map_texts(rows: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``rows.mapInArrow(run, schema)``, with workers that hand their memory back after each task.

    Spark keeps idle workers for a while. What they still held of one stage would add to what
    the next one takes on the same executor.
    """

    def tidy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
        if trim:
            trim(0)

    return rows.mapInArrow(tidy, schema)


class Remembered(dict):
    """What ``value_of`` says of a word, remembered because words repeat. Once full, it only takes no more."""

    def __init__(self):
        super().__init__()
        self.room = CACHED_BYTES

    def __missing__(self, word):
        value = self.value_of(word)
        if self.room > 0:
            self[word] = value
            self.room -= sys.getsizeof(word) + sys.getsizeof(value) + 100
        return value


class WordHashes(Remembered):
    """64-bit hashes by word."""

    def value_of(self, word: bytes) -> int:
        return xxhash.xxh3_64_intdigest(word)

    def of(self, words: Iterable[bytes], n: int) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, n)


def salted(x: np.ndarray, salt: int) -> np.ndarray:
    """Other integers for each ``salt``, to be mixed."""
    return x + np.uint64(salt * _STEP % 2**64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def window_hashes(words: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Order-sensitive hashes of all windows of ``size`` consecutive word hashes.

    Windows double in length, so a window costs log2(size) steps.
    """
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    span, power, out, done = 1, mixed(salted(words, seed)), None, 0
    while True:
        if size & span:
            part = power[done : done + n]
            out = part if out is None else mixed(salted(out * _MIX_1 + part, 1))
            done += span
        if done == size:
            return out
        power = mixed(salted(power[:-span] * _MIX_2 + power[span:], 1))
        span *= 2


#: Bytes of words in lower case; 0 for ASCII characters other than letters and digits, which part words.
PLAIN = np.array([c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 0 for c in range(256)], np.uint64)

_BASE = 0x5851F42D4C957F2D
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def plain_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of UTF-8 bytes start, and their hashes, regardless of case and punctuation.

    All words at once: a word's hash is a polynomial of its bytes, summed up over the
    powers of its place in ``data`` and divided by the power of its start.
    """
    if len(_POWERS[0]) < len(data):
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(max(len(data), 1 << 20), base, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.cumprod(steps)
    letters = PLAIN[data]
    inside = letters > 0
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    return starts, mixed(np.add.reduceat(letters * _POWERS[0][: len(data)], starts) * _POWERS[1][starts])
