import random
import re

import numpy as np
from rows import ODD_TEXTS, documents, words

from churnscope.llm.license_scan import NOTICES, PHRASES, Notice, best_block, find_licenses


def _plain(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _corpus():
    rng = random.Random(4)
    notices = [text for own in NOTICES.values() for text in own]
    out = ["The MIT  License, the mit-license; GNU GENERAL\npublic License!", "mit é license MIT licenses", "license apache license"]
    for k in range(80):
        said = _plain(notices[k % len(notices)])
        for _ in range(k % 4):  # some words of the notice are others
            said[rng.randrange(len(said))] = words(rng, 1)[0]
        out.append(" ".join(words(rng, rng.randrange(40)) + said + words(rng, rng.randrange(9))))
    return out + ODD_TEXTS


def test_phrases_and_notices_equal_brute_force(spark):
    texts = _corpus()
    found = {r.doc_id: r for r in find_licenses(documents(spark, texts), share=0.8).collect()}
    assert len(found) == len(texts)
    for doc_id, text in enumerate(texts):
        own, row = _plain(text), found[doc_id]
        places = sorted((k, label) for phrase, label in PHRASES.items() for k in range(len(own)) if own[k : k + len(phrase.split())] == phrase.split())
        starts = [k for k, _ in places]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(own), len(places), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        blocks = []
        for label, notice in ((label, _plain(t)) for label, own_texts in NOTICES.items() for t in own_texts):
            shared = [len(set(notice) & set(own[k : k + len(notice)])) for k in range(len(own))] or [0]
            if 10 * max(shared) >= 8 * len(set(notice)):
                blocks.append((label, shared.index(max(shared)), len(notice), max(shared) / len(set(notice))))
        outer = [b for b in blocks if not any(o[2] > b[2] and o[1] <= b[1] and b[1] + b[2] <= o[1] + o[2] for o in blocks)]
        assert sorted((n.label, n.first_word, n.share) for n in row.notices) == sorted((label, at, share) for label, at, _, share in outer)
        assert row.labels == ",".join(sorted({label for _, label in places} | {b[0] for b in outer}))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_blocks_count_repeated_words_once():
    notice = Notice("x", np.array([0, 1, 2]), 4, 3)
    assert best_block(np.array([0, 0, 0, 1, -1, 2, 1, 0]), notice) == (2, 3)
    assert best_block(np.array([-1, -1]), notice) == (0, 0)


def test_every_place_of_a_notice_counts(spark):
    by, by_sa = "licensed under CC BY", "licensed under CC BY-SA"
    texts = [f"{by_sa} one {by}", f"{by} one two {by} three {by}", f"{by_sa}, {by_sa}"]
    found = {r.doc_id: r for r in find_licenses(documents(spark, texts)).collect()}
    assert [found[k].labels for k in range(3)] == ["cc-by,cc-by-sa", "cc-by", "cc-by-sa"]
    assert [sorted((n.first_word, n.label) for n in found[k].notices) for k in range(3)] == [[(0, "cc-by-sa"), (6, "cc-by")], [(0, "cc-by"), (6, "cc-by"), (11, "cc-by")], [(0, "cc-by-sa"), (5, "cc-by-sa")]]


def test_no_documents(spark):
    assert find_licenses(documents(spark, ["x"]).limit(0)).count() == 0
