"""Personal data in texts: addresses, card and phone numbers, and what resembles them.

Patterns with exact checks find the plain cases. For the rest, a broad pattern proposes
overlapping spans around digits and at-signs, and gradient-boosted trees weigh their
format and the words before them. The trees learn from the plain cases and from variants of
them that no plain pattern finds: an at-sign spelled out, other separators, no plus sign.
Numbers that aren't personal data are the counterexamples. A threshold set on documents that
the trees haven't seen selects what is added.
Everything runs in DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.plans.workspace import ensure_checkpoint_dir

#: Kinds in the order in which spans with one start are listed. ``other`` are those that the trees add.
KINDS = ("email", "ip", "card", "phone", "other")

#: Patterns without repeated groups, on which long texts would exhaust the stack. For ``email`` and
#: ``card`` the text is prepared so that dots and separators in it are followed by what may follow.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++\.[A-Za-z0-9.-]++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9][0-9\x20-]++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_BYTES = r"^0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})" + r"\.0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})" * 3 + "$"

#: What may be personal: an at-sign, also spelled out in brackets, with its neighbours, or eight or more digits and separators up to the last digit.
_BROAD = r"(?<![^\x20\n])[^\x20\n@\[(]{1,64}+\x20?(?:@|[\[(]at[\])])\x20?[^\x20\n]{3,64}+|\+?[0-9(][0-9().\x20/-]{6,39}[0-9]"

#: Words before a span that announce personal data.
_CUES = r"(?i)(?:mail|contact|phone|tel|call|mobile|fax|card|account|ssn|passport|born|kontakt|telefon|correo|courriel)[^\n]{0,20}$"

#: Features of a proposed span ``s`` after the words ``before``; small integers, so that equal rows can be added up.
FEATURES = {
    "digits": lambda s, before: F.least(F.length(_digits(s)), F.lit(24)),
    "letters": lambda s, before: F.least(F.length(F.regexp_replace(s, "[^A-Za-z]++", "")), F.lit(24)),
    "dots": lambda s, before: F.least(F.length(F.regexp_replace(s, "[^.]++", "")), F.lit(6)),
    "dashes": lambda s, before: F.least(F.length(F.regexp_replace(s, "[^ ()/-]++", "")), F.lit(8)),
    "has_at": lambda s, before: s.rlike(r"@|[\[(]at[\])]").cast("int"),
    "plus": lambda s, before: F.startswith(s, F.lit("+")).cast("int"),
    "cue": lambda s, before: before.rlike(_CUES).cast("int"),
}

#: Trees, their step, and the share of known personal data among spans of each selected score at least. What
#: only the trees find isn't known, so it counts as wrong here, and the true share is higher.
TREES, STEP, PRECISION = 8, 0.5, 0.8


def _spans(text: Column, pattern: str, kind: str, valid) -> Column:
    """Structs ``start, kind, end`` of the matches that are valid. Places follow from the lengths between matches."""
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,kind:int,end:int>>").alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(F.coalesce(pair["hit"], F.lit("")))
        span = F.array(F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end")))
        kept = F.when(F.coalesce(valid(pair["hit"]), F.lit(False)), F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    pairs = F.zip_with(between, found, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
    return F.aggregate(pairs, first, add, lambda state: state["spans"])


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]++", "")


def _is_card(text: Column) -> Column:
    """14 to 19 digits with a right check digit: every second one from the right counts double, less 9 if over 9."""
    backwards = F.split(F.reverse(_digits(text)), "")
    worth = F.transform(backwards, lambda d, i: F.when(i % 2 == 1, F.coalesce(d.try_cast("int"), F.lit(0)) * 2 - F.when(d >= "5", 9).otherwise(0)).otherwise(F.coalesce(d.try_cast("int"), F.lit(0))))
    return F.length(_digits(text)).between(14, 19) & (F.aggregate(worth, F.lit(0), lambda a, x: a + x) % 10 == 0)


def _plain_spans(text: Column) -> Column:
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    dotted = F.regexp_replace(text, r"\.(?![A-Za-z0-9-])", "_")
    parted = F.regexp_replace(text, r"[\x20-](?![0-9])|(?<![0-9])[\x20-]", "_")
    return F.concat(
        F.when(F.contains(text, F.lit("@")), _spans(dotted, _EMAIL, "email", lambda x: x.isNotNull())).otherwise(none),
        F.when(text.rlike(r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"), _spans(text, _IP, "ip", lambda x: x.rlike(_BYTES))).otherwise(none),
        F.when(text.rlike(r"[0-9][0-9\x20-]{12}"), _spans(parted, _CARD, "card", _is_card)).otherwise(none),
        F.when(F.contains(text, F.lit("+")), _spans(text, _PHONE, "phone", lambda x: F.length(_digits(x)).between(10, 15))).otherwise(none),
    )


def _proposed(text: Column, plain_spans: Column) -> Column:
    """The broad pattern's spans, each with its features and ``plain``: 1 if it overlaps a plain span."""
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    wide = F.when(text.rlike(r"@|[\[(]at[\])]|[0-9(][0-9().\x20/-]{7}"), _spans(text, _BROAD, "other", lambda x: x.isNotNull())).otherwise(none)

    def described(span: Column) -> Column:
        plain = F.exists(plain_spans, lambda p: (p["start"] < span["end"]) & (p["end"] > span["start"]))
        return F.struct(span.alias("span"), plain.cast("int").alias("plain"), *_features(_within(text, span), text, span))

    return F.transform(wide, described)


def _within(text: Column, span: Column) -> Column:
    return F.substring(text, span["start"] + 1, span["end"] - span["start"])


def _features(s: Column, text: Column, span: Column) -> list[Column]:
    """Features of ``s`` in the place of ``span``."""
    before = F.substring(text, F.greatest(span["start"] - 29, F.lit(1)), F.least(span["start"], F.lit(30)))
    return [f(s, before).alias(name) for name, f in FEATURES.items()]


def _variants(text: Column, plain_spans: Column) -> Column:
    """Plain addresses, card and phone numbers, written as no plain pattern finds them, with their features."""
    email, card, phone = (KINDS.index(k) for k in ("email", "card", "phone"))

    def varied(span: Column) -> Column:
        s = _within(text, span)
        other = F.when(span["kind"] == email, F.regexp_replace(s, "@", " [at] ")).when(span["kind"] == card, F.translate(s, " -", "./")).when(F.xxhash64(s) % 2 == 0, F.regexp_replace(s, r"^\+([0-9]{1,3})", r"($1)")).otherwise(F.ltrim(s, F.lit("+")))
        return F.struct(span.alias("span"), F.lit(1).alias("plain"), *_features(other, text, span))

    return F.transform(F.filter(plain_spans, lambda p: p["kind"].isin(email, card, phone)), varied)


class Split(NamedTuple):
    """A feature compared with a number, and what it adds on either side: a step or another split."""

    feature: str
    cut: int
    low: "Split | float"
    high: "Split | float"

    def column(self, features: Callable[[str], Column]) -> Column:
        low, high = (x.column(features) if isinstance(x, Split) else F.lit(x) for x in (self.low, self.high))
        return F.when(features(self.feature) <= self.cut, low).otherwise(high)


def _margin(trees: list[Split], features: Callable[[str], Column]) -> Column:
    return sum((tree.column(features) for tree in trees), F.lit(0.0))


def _best_split(totals: list) -> Split | None:
    """The split that lowers the logistic loss most, from the sums of gradients for each feature's values."""
    best, out = 1e-6, None
    for f in FEATURES:
        values = sorted((r.value, r.g, r.h) for r in totals if r.feature == f)
        g, h = sum(v[1] for v in values), sum(v[2] for v in values)
        low_g = low_h = 0.0
        for value, dg, dh in values[:-1]:
            low_g, low_h = low_g + dg, low_h + dh
            gain = low_g**2 / (low_h + 1) + (g - low_g) ** 2 / (h - low_h + 1) - g**2 / (h + 1)
            if gain > best:
                best, out = gain, Split(f, value, -STEP * low_g / (low_h + 1), -STEP * (g - low_g) / (h - low_h + 1))
    return out


def _next_tree(rows: DataFrame) -> Split | None:
    """A tree of two levels for rows of features with gradients ``g`` and ``h``."""

    def sums(leaf: Column) -> list:
        pairs = F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in FEATURES))
        return rows.select(leaf.alias("leaf"), "g", "h", F.inline(pairs)).groupBy("leaf", "feature", "value").agg(F.sum("g").alias("g"), F.sum("h").alias("h")).collect()

    top = _best_split(sums(F.lit(0)))
    if top is None:
        return None
    totals = sums((F.col(top.feature) > top.cut).cast("int"))
    low, high = (_best_split([r for r in totals if r.leaf == side]) for side in (0, 1))
    return top._replace(low=low or top.low, high=high or top.high)


def learn_trees(documents: DataFrame) -> tuple[list[Split], float] | None:
    """Trees whose sum scores a proposed span, and the threshold of that sum.

    All documents count. Of every four, chosen by a hash of their ids, three fit the trees and one sets
    the threshold. Spans with equal features are counted together first, so the trees go over few rows.
    None if no threshold is precise enough or nothing was proposed.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    text, plain_spans = F.col("text"), F.col("plain_spans")
    spans = docs.withColumn("plain_spans", _plain_spans(text)).select("doc_id", F.inline(F.concat(_proposed(text, plain_spans), _variants(text, plain_spans))))
    rows = spans.groupBy((F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0).alias("unseen"), "plain", *FEATURES).agg(F.count("*").alias("n")).checkpoint()
    trees: list[Split] = []
    while len(trees) < TREES:
        p = 1 / (1 + F.exp(-_margin(trees, F.col)))
        tree = _next_tree(rows.where("not unseen").select(*FEATURES, ((p - F.col("plain")) * F.col("n")).alias("g"), (p * (1 - p) * F.col("n")).alias("h")))
        if tree is None:
            break
        trees.append(tree)
    levels = rows.where("unseen").groupBy(F.round(_margin(trees, F.col), 2).alias("margin")).agg(F.sum("n").alias("n"), F.sum(F.col("plain") * F.col("n")).alias("plain")).orderBy(F.desc("margin")).collect()
    threshold = None
    for level in levels:
        if level.margin <= 0 or level.plain < PRECISION * level.n:
            break
        threshold = level.margin
    return None if threshold is None else (trees, float(threshold) - 0.005)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """List the personal data of each document.

    ``documents`` needs ``doc_id`` (integer) and ``text``; other columns are ignored. Returns for
    every row ``doc_id``; the number of spans of each kind (``n_email`` to ``n_other``);
    ``spans`` as ``kind:start:end``, comma-joined, by start and then kind, counted in characters,
    end exclusive; and ``base_sha256`` of the same list without ``other``. Added spans don't
    overlap those of the plain patterns. A null text is empty.
    """
    learned = learn_trees(documents)
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = docs.withColumn("plain_spans", _plain_spans(F.col("text")))
    if learned is None:
        found = found.withColumn("added", F.array().cast("array<struct<start:int,kind:int,end:int>>"))
    else:
        trees, threshold = learned
        wanted = F.filter(_proposed(F.col("text"), F.col("plain_spans")), lambda x: (x["plain"] == 0) & (_margin(trees, lambda f: x[f]) >= threshold))
        found = found.withColumn("added", F.transform(wanted, lambda x: x["span"]))
    kinds = F.array(*(F.lit(k) for k in KINDS))
    listed = lambda spans: F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
    number = lambda k: F.size(F.filter("every", lambda s: s["kind"] == k)).cast("long")
    out = found.select("doc_id", "plain_spans", F.concat("plain_spans", "added").alias("every"))
    return out.select("doc_id", *(number(k).alias(f"n_{name}") for k, name in enumerate(KINDS)), F.sha2(listed(F.col("plain_spans")), 256).alias("base_sha256"), listed(F.col("every")).alias("spans"))
