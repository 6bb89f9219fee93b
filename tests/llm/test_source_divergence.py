import re
from collections import Counter, defaultdict

import numpy as np
from rows import ODD_TEXTS

from churnscope.llm import source_divergence as sd

COLUMNS = "text string, lang string, source string, term string, n int, rank string"


def _rows():
    texts = ["Ab ab é-日本 x1y", "ab CD cd cd", "é é ab\nAB", "cd zz", "12 --"] * 3 + ODD_TEXTS
    return [(t, ("en", "fr", None)[k % 3], ("a", "b", "c", None)[k % 4], "clash", 1, "clash") for k, t in enumerate(texts)]


def _expected(rows, least, top):
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, *_ in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    out = set()
    for lang, seen in held.items():
        kept = [t for t, n in seen.items() if n >= least]
        own = {s: c for (of, s), c in counts.items() if of == lang}

        def parts(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        shares, whole = {s: parts(c) for s, c in own.items()}, parts(sum(own.values(), Counter()))
        for s, p in shares.items():
            pairs = {o: sum(abs(p[t] - q[t]) for t in kept) for o, q in shares.items() if o != s}
            terms = {t: p[t] - whole[t] for t in kept if own[s][t] and p[t] > whole[t]}
            for part, values, last in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:last]
                out |= {(lang, s, part, item, value, k) for k, (item, value) in enumerate(ranked, 1)}
    return out


def test_divergences_equal_brute_force(spark, monkeypatch):
    rows = _rows()
    documents = spark.createDataFrame(rows, COLUMNS)
    found = sd.source_divergence(documents, min_documents=2, top=2).collect()
    assert {tuple(r) for r in found} == _expected(rows, 2, 2) and len(found) == len(set(found))
    monkeypatch.setattr(sd, "CELLS", 2)  # many shards
    monkeypatch.setattr(sd, "SLICE", 10)
    assert set(sd.source_divergence(documents, min_documents=2, top=2).collect()) == set(found)


def test_no_documents_and_no_common_terms(spark):
    documents = spark.createDataFrame(_rows(), COLUMNS)
    assert sd.source_divergence(documents.limit(0)).count() == 0
    without_terms = sd.source_divergence(documents, min_documents=10**6).collect()
    assert {(r.part, r.value) for r in without_terms} == {("pair", 0)}


def test_shares_of_huge_counts_are_exact():
    counts, total, terms = [0, 7, 10**13 + 1, 3 * 10**14], 10**15 + 3, 12345
    assert sd.shares(np.array(counts), np.int64(total), terms).tolist() == [1 + 10**9 * (c + 5) // (total + 5 * terms) for c in counts]


def test_counts_are_not_joined_by_language_alone(spark):
    """A language has very many counts, which would all meet on one key."""
    found = sd.source_divergence(spark.createDataFrame(_rows(), COLUMNS), min_documents=2, top=2)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftOuter" in plan and not re.search(r"Join LeftOuter, \(lang#\d+ = lang#\d+\)", plan)
