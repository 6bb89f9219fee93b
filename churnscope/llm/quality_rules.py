"""Quality rules learned from labelled documents, as ordered Spark conditions.

Sequential covering: a rule grows one threshold at a time, each the one that tells bad
documents from good ones best, is then cut back on documents that it hasn't seen, and
takes the documents that it covers out of the next rule's sample. The rules become one
``CASE WHEN`` expression. Everything runs in DataFrame expressions.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm.text import labelled_sample
from churnscope.plans.workspace import ensure_checkpoint_dir

_SPACE = r"[\x20\x09-\x0D]"

#: Measures of a text that rules test, from the columns of ``text_statistics``.
MEASURES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "mark_share": "n_marks / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "line_repeat_share": "n_dup_lines / greatest(n_lines, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
}

#: Thresholds tried for each measure, conditions in a rule, and rules at most.
THRESHOLDS, CONDITIONS, RULES = 20, 3, 6

#: Share of bad documents among those that a rule covers, at least.
PRECISION = 0.95


class Condition(NamedTuple):
    measure: str
    above: bool
    threshold: float

    def column(self) -> Column:
        return F.col(self.measure) > self.threshold if self.above else F.col(self.measure) <= self.threshold


def text_statistics(rows: DataFrame, text: Column) -> DataFrame:
    """``rows`` with the statistics of a text that the rules and their measures need.

    Words are runs of characters other than ASCII white space. Windows of three words are
    found again by sorting: each becomes one integer, its hash above and its place below, so
    that equal windows meet. A null text counts as empty.
    """
    body = F.btrim(F.coalesce(text.cast("string"), F.lit("")), F.lit(" \t\n\x0b\f\r"))
    out = rows.withColumn("body", body).withColumn("words", F.when(F.col("body") != "", F.split("body", _SPACE + "+")).otherwise(F.array().cast("array<string>")))
    out = out.withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "word_chars": F.length(F.array_join("words", "")).cast("long"),
            "n_symbols": F.length(F.regexp_replace("body", r"[^#*$%&|<>]++", "")).cast("long"),
            "n_marks": F.length(F.regexp_replace("body", r"[^!?]++", "")).cast("long"),
            "n_capitals": F.length(F.regexp_replace("body", r"[^A-Z]++", "")).cast("long"),
            "lines": F.filter(F.split(F.coalesce(text.cast("string"), F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(" \t\x0b\f\r")) != ""),
            "hashes": F.transform("words", lambda w: F.xxhash64(w)),
            "bits": F.ceil(F.log2(F.size("words") + 1.0)).cast("int"),
        }
    )
    keyed = F.transform(
        F.slice("hashes", 1, F.greatest(F.size("hashes") - 2, F.lit(0))),
        lambda x, i: F.call_function("shiftleft", F.xxhash64(x, F.get("hashes", i + 1), F.get("hashes", i + 2)), F.col("bits")).bitwiseOR(i.cast("long")),
    )
    out = out.withColumn("ranked", F.sort_array(keyed))
    above = lambda x: F.call_function("shiftright", x, F.col("bits"))
    again = F.filter("ranked", lambda x, i: F.coalesce(above(x) == above(F.get("ranked", i - 1)), F.lit(False)) | F.coalesce(above(x) == above(F.get("ranked", i + 1)), F.lit(False)))
    below = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - 1
    out = out.withColumn("places", F.sort_array(F.transform(again, lambda x: x.bitwiseAND(below))))
    new_words = F.transform("places", lambda p, i: F.coalesce(F.least(F.get("places", i + 1) - p, F.lit(3).cast("long")), F.lit(3).cast("long")))
    out = out.withColumns({"n_repeat_words": F.aggregate(new_words, F.lit(0).cast("long"), lambda a, x: a + x), "n_lines": F.size("lines").cast("long"), "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")})
    return out.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).drop("body", "words", "lines", "hashes", "bits", "ranked", "places")


def learn_rules(documents: DataFrame, labels: DataFrame, label: str = "quality", sample: int = 8192) -> list[list[Condition]]:
    """Rules for documents with label 0, from at most ``sample`` labelled documents outside the held-out fold.

    Two thirds of them grow the rules and a third prunes them. No rule comes of a sample
    without label 0.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    known = text_statistics(labelled_sample(documents, labels, label, sample), F.col("text"))
    measured = known.select((F.col("label") <= 0).cast("int").alias("bad"), F.pmod(F.xxhash64("n_words", "word_chars"), F.lit(3)).alias("part"), *(F.expr(e).cast("double").alias(m) for m, e in MEASURES.items())).checkpoint()
    steps = [k / THRESHOLDS for k in range(1, THRESHOLDS)]
    cuts = measured.agg(*(F.percentile_approx(m, steps, 2000).alias(m) for m in MEASURES), *(F.percentile_approx(F.when(F.col("bad") == 1, F.col(m)), steps, 2000).alias(f"{m}_bad") for m in MEASURES)).first()
    thresholds = {m: sorted({*(cuts[m] or []), *(cuts[f"{m}_bad"] or [])}) for m in MEASURES}
    rules: list[list[Condition]] = []
    left = measured
    while len(rules) < RULES:
        rule = _pruned(_grown(left.where("part > 0"), thresholds), left.where("part = 0"))
        if not rule:
            break
        rules.append(_centred(rule, left))
        left = left.where(~_all(rule))
    return rules


def _all(rule: list[Condition]) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


def _number_below(thresholds: list[float], value: Column) -> Column:
    return F.size(F.filter(F.array(*map(F.lit, thresholds)), lambda t: t < value))


def _grown(rows: DataFrame, thresholds: dict[str, list[float]]) -> list[Condition]:
    """Add the condition with the highest information gain until only bad documents are covered."""
    rule: list[Condition] = []
    while len(rule) < CONDITIONS:
        places = [F.struct(F.lit(m).alias("measure"), _number_below(thresholds[m], F.col(m)).alias("place")) for m in MEASURES]
        counts = rows.where(_all(rule)).select("bad", F.inline(F.array(*places))).groupBy("measure", "place").agg(F.sum("bad").alias("bad"), F.count("*").alias("n")).collect()
        one = [r for r in counts if r.measure == next(iter(MEASURES))]
        bad, n = sum(r.bad for r in one), sum(r.n for r in one)
        before = bad / n if n else 0
        if not bad or bad == n:
            break
        best = (0.0, None)
        for m in MEASURES:
            for k, t in enumerate(thresholds[m]):
                for above in (True, False):
                    own = [r for r in counts if r.measure == m and (r.place > k) == above]
                    b, a = sum(r.bad for r in own), sum(r.n for r in own)
                    if b:
                        best = max(best, (b * (math.log2(b / a) - math.log2(before)), Condition(m, above, float(t))), key=lambda x: x[0])
        if best[1] is None:
            break
        rule.append(best[1])
    return rule


def _pruned(rule: list[Condition], rows: DataFrame) -> list[Condition]:
    """The shortest beginning of the rule that is as precise as any on other documents; none if that isn't enough."""
    if not rule:
        return []
    covers = [_all(rule[: k + 1]) for k in range(len(rule))]
    counts = rows.agg(*(F.count_if(c).alias(f"n{k}") for k, c in enumerate(covers)), *(F.count_if(c & (F.col("bad") == 1)).alias(f"bad{k}") for k, c in enumerate(covers))).first()
    worth = [(counts[f"bad{k}"] + 1) / (counts[f"n{k}"] + 1.05) if counts[f"bad{k}"] else 0 for k in range(len(rule))]
    best = worth.index(max(worth))
    return rule[: best + 1] if worth[best] >= PRECISION else []


def _centred(rule: list[Condition], rows: DataFrame) -> list[Condition]:
    """The rule with each threshold halfway between the nearest measures on its two sides."""
    sides = rows.agg(*(f(F.when(side(F.col(c.measure), c.threshold), F.col(c.measure))).alias(f"{name}{k}") for k, c in enumerate(rule) for name, f, side in (("below", F.max, lambda a, b: a <= b), ("over", F.min, lambda a, b: a > b)))).first()
    middle = [c.threshold if sides[f"below{k}"] is None or sides[f"over{k}"] is None else (sides[f"below{k}"] + sides[f"over{k}"]) / 2 for k, c in enumerate(rule)]
    return [c._replace(threshold=t) for c, t in zip(rule, middle)]


def rule_number(rules: list[list[Condition]]) -> Column:
    """The first rule that covers a row of measures, counted from 1; 0 if none does."""
    out = None
    for k, rule in enumerate(rules, 1):
        out = F.when(_all(rule), k) if out is None else out.when(_all(rule), k)
    return F.lit(0) if out is None else out.otherwise(0)


def judged(rows: DataFrame, text: Column, rules: list[list[Condition]]) -> DataFrame:
    """``rows`` with its statistics, the measures, ``rule`` (the number of the rule that rejects it) and ``kept``."""
    out = text_statistics(rows, text).withColumns({m: F.expr(e).cast("double") for m, e in MEASURES.items()})
    out = out.withColumn("rule", rule_number(rules))
    return out.withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0))


def judge_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict for each document.

    ``documents`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``quality`` (0 is
    bad); other columns are ignored. A document is kept if it has 50 words or more, repeated
    windows of three words cover half of them at most, and no learned rule covers it. Null
    and empty texts have no words and so are not kept. Returns a row for every row.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("given"))
    return judged(rows, F.col("given"), learn_rules(documents, labels)).drop("given", *MEASURES)


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with all their columns."""
    rows = documents.select(F.struct("*").alias("row"))
    # A column that changes from run to run keeps the filter above the statistics; pushed below, it would repeat them for each condition.
    verdicts = judged(rows, F.col("row.text"), learn_rules(documents, labels)).select("row", "kept", F.monotonically_increasing_id().alias("place"))
    return verdicts.where("kept and place >= 0").select("row.*")
