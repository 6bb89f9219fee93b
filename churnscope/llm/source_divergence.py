"""How far the sources of a language differ in the words they use.

Arrow kernels count terms inside the tasks that read the texts: lower-case, split, encode as
a dictionary, group. Only these partial counts are shuffled. The terms of a language are then
dealt to shards, each a matrix of sources by terms, which give partial divergences to add up.
All numbers are integers, so results don't depend on how rows are dealt.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.llm.text import map_texts
from churnscope.plans.workspace import ensure_checkpoint_dir

#: What separates terms: ASCII characters other than letters.
NOT_TERM = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"

#: Shares are counted in billionths, and each count is raised by this much, so that no share is 0.
SCALE, SMOOTHING = 1_000_000_000, 5

#: Bytes of text whose terms are counted at once, and cells of a shard's matrix.
SLICE, CELLS = 16_000_000, 200_000

_COUNTED = "lang string, source string, term string, n long, docs long"
_PARTIAL = "lang string, source string, part string, item string, value long"


def source_divergence(documents: DataFrame, min_documents: int = 30, top: int = 50) -> DataFrame:
    """Compare the term shares of each source with the other sources and with the whole language.

    ``documents`` needs ``text``, ``lang`` and ``source``, where null counts as empty; other columns
    are ignored, and equal rows count each. Terms are runs of letters and of characters beyond
    ASCII, with A to Z lower-cased. A language keeps those that at least ``min_documents`` of its
    rows hold. Shares are smoothed and in billionths.

    Returns ``lang, source, part, item, value, rank``, ranked within each source and part by value
    and then item. Part ``pair`` has the summed differences from each other source of the language
    (0 without terms). Part ``term`` has the ``top`` terms that the source uses more than the
    language does. An empty table gives no rows.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    lang, source, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("lang", "source", "text"))
    # Before the space, each text has an empty term, which stands for its source.
    given = documents.select(lang.alias("lang"), source.alias("source"), F.concat(F.lit(" "), text).alias("text"))
    partial = map_texts(given, _count_terms, _COUNTED)
    counts = partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")).checkpoint()

    terms = counts.where("term <> ''").groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_documents).select("lang", "term")
    named = counts.where("term = ''").select("lang", "source")
    members = named.select("lang", F.lit(1).alias("sources"), F.lit(0).alias("terms")).unionAll(terms.select("lang", F.lit(0), F.lit(1)))
    sizes = members.groupBy("lang").agg(F.sum("sources").alias("sources"), F.sum("terms").alias("terms"))
    sizes = sizes.withColumn("shards", F.greatest(F.lit(1), F.ceil(F.col("sources") * F.col("terms") / CELLS)).cast("long"))

    # Terms learn their shard before their counts join them, so no join by language alone touches the counts.
    dealt = terms.join(F.broadcast(sizes.select("lang", "shards")), "lang").select("lang", "term", F.pmod(F.xxhash64("term"), "shards").alias("shard"))
    rows = counts.select("lang", "source", "term", "n").join(dealt, ["lang", "term"]).select("lang", "shard", "source", "term", "n")
    sums = rows.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = named.join(sums, ["lang", "source"], "left").fillna(0, ["total"])
    totals = sources.join(sizes, "lang").select(F.col("lang").alias("of_lang"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)).alias("of_shard"), F.col("source").alias("of_source"), "total", "terms")
    partial = rows.groupBy("lang", "shard").cogroup(totals.groupBy("of_lang", "of_shard")).applyInArrow(_differences(top), _PARTIAL)

    summed = partial.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return summed.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts of bounded size; a longer text is a part of its own."""
    ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))
    lo = 0
    while lo < batch.num_rows:
        hi = max(lo + 1, int(np.searchsorted(ends, (ends[lo - 1] if lo else 0) + SLICE, "right")))
        yield batch.slice(lo, hi - lo)
        lo = hi


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each source's texts hold a term, and how many of them do."""
    for batch in batches:
        for part in _slices(batch):
            split = pc.split_pattern_regex(pc.ascii_lower(part.column("text")), NOT_TERM)
            terms = pc.list_flatten(split).dictionary_encode()
            held = pa.table({"row": pc.list_parent_indices(split), "term": terms.indices})
            by_text = held.group_by(["row", "term"]).aggregate([([], "count_all")])
            lang, source = (part.column(c).dictionary_encode() for c in ("lang", "source"))
            at = by_text.column("row")
            full = pa.table([lang.indices.take(at), source.indices.take(at), by_text.column("term"), by_text.column("count_all")], names=["lang", "source", "term", "n"])
            out = full.group_by(["lang", "source", "term"]).aggregate([("n", "sum"), ([], "count_all")])
            names = [x.dictionary.take(out.column(c)) for c, x in (("lang", lang), ("source", source), ("term", terms))]
            yield from pa.table([*names, out.column("n_sum"), out.column("count_all")], names=["lang", "source", "term", "n", "docs"]).to_batches()


def shares(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """``1 + floor(SCALE * (count + SMOOTHING) / (total + SMOOTHING * terms))``, exactly.

    Divides three digits at a time, since the product may not fit into 64 bits.
    """
    below = totals + SMOOTHING * terms
    rest, out = counts + SMOOTHING, np.zeros(np.broadcast(counts, below).shape, np.int64)
    for _ in range(3):
        rest = rest * 1000
        out, rest = out * 1000 + rest // below, rest % below
    return out + 1


def _differences(top: int) -> Callable:
    def run(rows: pa.Table, totals: pa.Table) -> pa.Table:
        """Differences of all sources of a language over some of its terms."""
        sources, lang = totals.column("of_source").to_pylist(), totals.column("of_lang")[0].as_py()
        n_terms, per_source = totals.column("terms")[0].as_py(), totals.column("total").to_numpy()
        encoded = rows.column("term").combine_chunks().dictionary_encode()
        names = encoded.dictionary.to_pylist() if len(encoded) else []
        counts = np.zeros((len(sources), len(names)), np.int64)
        place = pc.index_in(rows.column("source"), pa.array(sources, pa.string())).to_numpy()
        counts[place, encoded.indices.to_numpy()] = rows.column("n").to_numpy()

        out: list[tuple[str, str, str, int]] = []
        if n_terms:
            own = shares(counts, per_source[:, None], n_terms)
            whole = shares(counts.sum(axis=0), per_source.sum(), n_terms)
        else:
            own, whole = counts, counts.sum(axis=0)
        for k, source in enumerate(sources):
            apart = np.abs(own - own[k]).sum(axis=1).tolist()
            out += [(source, "pair", other, value) for j, (other, value) in enumerate(zip(sources, apart)) if j != k]
            more = np.where(counts[k] > 0, own[k] - whole, 0)
            above = np.flatnonzero(more > 0)
            if len(above) > top:
                above = above[more[above] >= np.partition(more[above], -top)[-top]]
                above = sorted(above, key=lambda j: (-more[j], names[j]))[:top]
            out += [(source, "term", names[j], int(more[j])) for j in above]
        columns = [pa.array([r[i] for r in out], pa.int64() if i == 3 else pa.string()) for i in range(4)]
        return pa.table([pa.array([lang] * len(out), pa.string()), *columns], names=["lang", "source", "part", "item", "value"])

    return run
