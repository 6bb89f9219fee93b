"""Classifiers and rules on labelled documents of the test tables, measured on held-out ones."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from rows import ODD_TEXTS, documents, words

from churnscope.llm.benchmark_leaks import benchmark_leaks, common_length
from churnscope.llm import quality_votes, toxicity
from churnscope.llm.quality_rules import judge_quality, keep_good, text_statistics
from churnscope.llm.quality_votes import quality_scores
from churnscope.llm.text import read_table
from churnscope.llm.toxicity import build_trie, nearest_term, toxicity_scores


@pytest.fixture(scope="module")
def tables(spark, request):
    location = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return read_table(spark, location, "documents"), read_table(spark, location, "labels"), read_table(spark, location, "benchmark")


@pytest.mark.parametrize("scores, label, least", [(quality_scores, "quality", 0.95), (toxicity_scores, "toxic", 0.88)])
def test_held_out_accuracy(tables, scores, label, least):
    docs, labels, _ = tables
    rows = scores(docs, labels).join(labels, "doc_id").where("held_out").select("predicted", label).collect()
    assert sum(r[0] == r[1] for r in rows) >= least * len(rows) > 0


@pytest.mark.parametrize("scores", [quality_scores, toxicity_scores])
def test_odd_texts_and_no_labels_have_scores(spark, tables, scores):
    rows = scores(documents(spark, ODD_TEXTS), tables[1].limit(0)).collect()
    assert len(rows) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in rows)


def test_nearest_term():
    trie = build_trie(["worthless", "stupid"])
    assert nearest_term("stupid", trie) == ("stupid", 0)
    for near in ("stupd", "sstupid", "stupib", "tupid", "stupidx"):
        assert nearest_term(near, trie) == ("stupid", 1)
    assert nearest_term("stpd", trie) is None


def test_misspelled_terms_of_five_letters_count(spark, tables):
    docs, labels, _ = tables
    # invented insults, spelled right and wrong
    texts = ["you are an idiot and a moron", "you are an idi0t and a morron", "you are an idot and a m0ron", "you are a friend and a neighbour"]
    rows = toxicity_scores(docs.select("doc_id", "text").union(documents(spark, texts, -4).select("doc_id", "text")), labels).where("doc_id < 0").orderBy("doc_id").collect()
    assert [r.n_terms for r in rows] == [2, 2, 2, 0]
    assert rows[1].score > rows[3].score and rows[2].score > rows[3].score


def test_statistics_and_kept_documents(spark, tables):
    labels = tables[1]
    texts = ODD_TEXTS + ["a b c a b c", "x\n x \nx\n\n", "  a\x0bb c", "a a a a"]
    found = {r.doc_id: r for r in judge_quality(documents(spark, texts), labels).collect()}
    for doc_id, text in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        seen = Counter(zip(w, w[1:], w[2:]))
        again = {j for k in range(len(w) - 2) if seen[tuple(w[k : k + 3])] > 1 for j in range(k, k + 3)}
        r = found[doc_id]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(again))
    larger = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = read_table(spark, larger, "documents"), read_table(spark, larger, "labels")
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns
    quality = kept.join(labels, "doc_id").groupBy().agg({"quality": "avg"}).first()[0]
    assert quality > 0.98


def test_planted_items_are_found(spark, tables):
    docs, _, benchmark = tables
    items = {r.item_id: r.text for r in benchmark.limit(6).collect()}
    planted = {10_000 + k: f"Some words before it. {t} And some after." for k, t in items.items()}
    reworded = {20_000 + k: " ".join(w for n, w in enumerate(t.split()) if n % 9) for k, t in items.items()}
    more = spark.createDataFrame([*planted.items(), *reworded.items(), (-1, None), (-2, "")], "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks(docs.select("doc_id", "text").union(more), benchmark).collect()}
    assert {(10_000 + k, k) for k in items} | {(20_000 + k, k) for k in items} <= found
    assert not [x for x in found if x[0] < 0]


def test_items_in_many_copies_are_found(spark):
    rng = random.Random(5)
    item = " ".join(f"{w}{k}" for k, w in enumerate(words(rng, 40)))
    others = [" ".join(f"{w}{rng.randrange(900)}" for w in words(rng, 60)) for _ in range(400)]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = benchmark_leaks(documents(spark, [f"Before it. {item} After it."] * 3000 + others), benchmark)
    assert sorted(r.doc_id for r in found.collect()) == list(range(3000))


def test_excerpts_of_items_are_found(spark):
    rng = random.Random(6)
    item, *others = ([f"{w}{rng.randrange(900)}" for w in words(rng, 150)] for _ in range(50))
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    texts = [" ".join(others[0] + item[20:75] + others[1]), *map(" ".join, others[2:])]
    assert [r.doc_id for r in benchmark_leaks(documents(spark, texts), benchmark).collect()] == [0]


def test_common_length():
    assert common_length(np.array([1, 2, 3, 4, 2]), np.array([2, 9, 3, 2, 4])) == 3


def test_long_terms_are_found_misspelled():
    term = "ka" * 35
    kinds = toxicity._Kinds(build_trie([term]))
    assert kinds[term.encode()] == toxicity.EXACT and kinds[term[1:].encode()] == toxicity.NEARLY and not kinds[(term + "kaka").encode()]


def test_white_space_around_lines_counts(spark):
    texts = [" x\nx", "x\nx ", "x\nx", "x\n\n x\n x"]
    found = text_statistics(documents(spark, texts).select("doc_id", F.col("text").alias("given")), F.col("given")).collect()
    assert {r.doc_id: r.n_dup_lines for r in found} == {0: 0, 1: 0, 2: 1, 3: 1}


def test_operators_that_learn_on_empty_tables(spark):
    none, labels = documents(spark, ["x"]).limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert judge_quality(none, labels).count() == quality_scores(none, labels).count() == toxicity_scores(none, labels).count() == 0
    assert benchmark_leaks(none, spark.createDataFrame([(1, "an item of a test")], "item_id long, text string")).count() == 0


def test_votes_equal_a_comparison_one_by_one():
    rng = np.random.default_rng(2)
    terms, labels = rng.random((60, quality_votes.TERMS), dtype=np.float32), rng.integers(0, 2, 60)
    voters = quality_votes._fit(terms, labels, 5)
    asked = rng.random((9, quality_votes.TERMS), dtype=np.float32)
    base = (labels.sum() + 1) / 62
    for row, score in zip(asked, voters.scores(asked)):
        place = row @ voters.projection
        like = [(max(float(place @ v) / float(np.linalg.norm(place)), 0.0), int(label)) for v, label in zip(voters.vectors, labels)]
        nearest = sorted(like, reverse=True)[:5]
        weights = [w**8 for w, _ in nearest]
        expected = (sum(w for w, (_, label) in zip(weights, nearest) if label) + 1e-6 * base) / (sum(weights) + 1e-6)
        assert score == pytest.approx(expected, abs=1e-4)
