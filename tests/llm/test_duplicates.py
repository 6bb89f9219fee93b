import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from rows import ODD_TEXTS, documents, words

from churnscope.llm import near_duplicates, text
from churnscope.llm.components import smallest_reachable
from churnscope.llm.near_duplicates import near_duplicate_groups, super_minhash
from churnscope.llm.repeated_passages import remove_repeated_passages


def _corpus():
    rng = random.Random(3)
    shared = words(rng, 50)
    out = []
    for k in range(40):
        own = words(rng, rng.randint(5, 120))
        out.append(" ".join(own[:3] + shared[k % 5 : 40 + k % 7] + own[3:] if k % 3 == 0 else own))
    base = words(rng, 90)
    for k in range(30):  # near copies of one text
        copy = list(base)
        for at in rng.sample(range(90), k % 9):
            copy[at] = words(rng, 1)[0]
        out.append(" ".join(copy))
    return out + out[:4] + [" ".join(base * 2)] + ODD_TEXTS


def test_repeated_passages_equal_brute_force(spark):
    texts, size = _corpus(), 8
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[k : k + size]) for w in split for k in range(len(w) - size + 1))
    expected = {}
    for doc_id, w in enumerate(split):
        gone = {j for k in range(len(w) - size + 1) if seen[tuple(w[k : k + size])] > 1 for j in range(k, k + size)}
        expected[doc_id] = (len(w), len(gone), sha256(b" ".join(x for k, x in enumerate(w) if k not in gone)).hexdigest())
    found = remove_repeated_passages(documents(spark, texts), window=size).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found} == expected


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 400])
def test_near_duplicate_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    texts = _corpus()
    sets = []
    for t in texts:
        w = (t or "").lower().encode().split()
        sets.append({tuple(w[k : k + 2]) for k in range(len(w) - 1)} or ({tuple(w)} if w else set()))
    root = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    found = near_duplicate_groups(documents(spark, texts), shingle=2, percent=80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {k: (len(s), root[k], root[k] == k) for k, s in enumerate(sets)}


def _shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {f for f in disk.getAllFiles().mkString("\n").split("\n") if f.endswith(".data")}


def test_texts_without_a_near_copy_are_not_shuffled(spark, scratch_dir):
    rng = random.Random(4)
    texts = ["".join(chr(rng.randint(97, 122)) if rng.random() < 0.8 else " " for _ in range(12_000)) for _ in range(300)]
    documents(spark, [*texts, texts[0] + " more"]).write.parquet(os.path.join(scratch_dir, "documents"))
    docs = spark.read.parquet(os.path.join(scratch_dir, "documents"))
    before = _shuffle_files(spark)
    assert near_duplicate_groups(docs).where("not kept").count() == 1
    shuffled = sum(os.path.getsize(f) for f in _shuffle_files(spark) - before)
    assert 0 < shuffled < sum(map(len, texts)) / 4


@pytest.mark.parametrize("bits", [text.FILTER_BITS, 64])
def test_rows_having_and_lacking_keys(spark, monkeypatch, bits):
    monkeypatch.setattr(text, "FILTER_BITS", bits)
    ids = [None, None, -5, 2**62, *range(200), *range(20)]
    rows = spark.createDataFrame([(k, str(i)) for i, k in enumerate(ids)], "doc_id long, text string")
    keys = spark.createDataFrame([(k,) for k in [None, -5, 2**62, 7, 7, 150, 999]], "doc_id long")
    known = {str(i) for i, k in enumerate(ids) if k in (-5, 2**62, 7, 150)}
    found = {r.text for r in text.maybe_having(rows, keys, "doc_id").collect()}
    assert known <= found and (bits == 64 or len(found - known) <= 2)  # a null key may match a null
    assert sorted(r.text for r in text.lacking(rows, keys, "doc_id").collect()) == sorted({str(i) for i in range(len(ids))} - known)


def test_shared_elements_of_sets():
    rng = random.Random(7)
    sets = [{rng.randrange(9000) for _ in range(rng.choice([1, 50, 8000]))} for _ in range(12)]
    arrays = [np.array(sorted(s), np.uint64) for s in sets]
    assert near_duplicates.shared_elements(arrays[:5], arrays[5:]).tolist() == [[len(a & b) for b in sets[5:]] for a in sets[:5]]
    apart = near_duplicates.shared_elements([np.array([1], np.uint64)], [np.array([2], np.uint64)])
    assert apart.tolist() == [[0]]


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(0)
    a = np.unique(rng.integers(0, 2**63, 900, dtype=np.uint64))
    b = np.unique(np.concatenate([a[:600], rng.integers(0, 2**63, 300, dtype=np.uint64)]))
    one, other = super_minhash([a, b], 240)
    assert abs((one == other).mean() - 0.5) < 0.12


def test_components_of_random_graph(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(k, k + 1) for k in range(400, 440)]
    root = {n: n for e in edges for n in e}
    for _ in root:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    found = {r.node: r.root for r in smallest_reachable(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {n: r for n, r in root.items() if any(n in e and e[0] != e[1] for e in edges)}


def test_empty_tables(spark):
    none = documents(spark, ["x"]).limit(0)
    assert remove_repeated_passages(none).count() == 0
    assert near_duplicate_groups(none).count() == 0
