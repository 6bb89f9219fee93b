"""Cheapest repairs that give conversations the turns a chat model is trained on.

A sound conversation is empty, or an optional system turn followed by pairs of a user's and an
assistant's turn. Each row may be kept, given another role or deleted, and empty turns may be
inserted. Costs are integers. A repair is a path through a lattice whose nodes are places
between rows and the role that came last.

The shortest path is found by auction. Every node has a price, never above what it costs to get
from there to the end. From each node in turn a path is extended along the cheapest arc; if that
costs more than the node's price, the price rises and the path is contracted by one node. Once
prices have converged, the arcs that they pay for exactly are those of shortest paths, and of
these the first in alphabetical order is followed.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.llm.text import Remembered, map_texts

#: What came last: nothing, or a turn of one of these roles.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}

#: The speaker whose turn it is, by what came last.
SPEAKER = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}

#: Costs of edits by their initials, and of a truncated turn that stays.
COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}
TRUNCATED_COST = 3

#: What is wrong with a row.
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)

_SPACE = " \t\n\x0b\f\r"
_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_PLAN = f"conv_id long, {', '.join(f'{c} long' for c in _COUNTS)}, audit string"


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Count the faults of each conversation and repair it at the least cost.

    ``turns`` needs ``conv_id``, ``turn`` (integers), ``role`` and ``text``; other columns are
    ignored. Null roles and texts count as one space. Rows are taken by turn, null turns first;
    rows of one turn go by role, then text. A row is blank if its text has only white space, else a
    duplicate if role and text occur earlier, else truncated if the text doesn't end in ``.``,
    ``!`` or ``?``. Blank and duplicate rows must go. ``conversations`` (``conv_id``) names
    conversations to report even without rows.

    Returns for each conversation: ``conv_id``; ``gaps``, the turn numbers missing between the
    first and the last; ``blank``, ``duplicate`` and ``truncated`` rows; ``illegal``, the neighbours
    whose roles may not follow each other; ``cost``; ``audit``, the initials of the edits (delete,
    insert, keep, rerole) in order; and ``repaired_sha256`` of the repaired ``role:text`` lines.
    Rows with a null ``conv_id`` are one conversation.

    An audit has a letter for each row, so one task can hold a conversation's audit but not its
    texts: these are only streamed through.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(" "))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"), text.alias("text"))
    # Texts rarely decide the order. Their start and a digest do so without being shuffled whole.
    rows = rows.withColumns({"begin": F.left("text", F.lit(64)), "digest": F.unhex(F.sha2("text", 256))})
    end = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1))
    own_fault = F.when(end == "", BLANK).when(end.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    order = [F.asc_nulls_first("turn"), "role", "begin", "digest"]

    light = rows.select("conv_id", "turn", "role", "begin", "digest", own_fault.alias("fault"), F.lit(True).alias("present"))
    if conversations is not None:
        nothing = [F.lit(None).cast(light.schema[c].dataType).alias(c) for c in light.columns[1:-1]]
        light = light.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct().select("conv_id", *nothing, F.lit(False).alias("present")))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))) > 1
    judged = light.repartition("conv_id").withColumn("fault", F.when(earlier & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault")))
    plans = map_texts(judged.sortWithinPartitions("conv_id", *order, "fault").select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "fault", "present"), _plan_repairs, _PLAN)

    # Each conversation's plan comes before its texts.
    no_plan = [F.lit(None).cast(f.dataType).alias(f.name) for f in plans.schema[1:]]
    no_text = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in rows.columns[1:]]
    both = plans.select("*", *no_text, F.lit(0).alias("kind")).unionByName(rows.select("*", *no_plan, F.lit(1).alias("kind")))
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", "kind", *order)
    return map_texts(ordered.select("conv_id", *_COUNTS, "audit", "kind", "role", "text"), _apply_repairs, f"{_PLAN}, repaired_sha256 string")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _output(rows: Iterator[tuple], names: list[str], size: int = 1000) -> Iterator[pa.RecordBatch]:
    """Batches of rows whose first columns are integers and whose columns from ``audit`` on are strings."""
    types = [pa.int64() if n in ("conv_id", *_COUNTS) else pa.string() for n in names]
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)


def _plan_repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts and audit of each conversation, whose rows come in order."""

    settled, same = Settled(), {}

    def plans() -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(batches), key=lambda r: r[0]):
            kinds, faults, numbers, illegal, last = [], [0] * 4, _Gaps(), 0, None
            for _, turn, initial, fault, present in rows:
                if not present:
                    continue
                numbers.add(turn)
                faults[fault] += 1
                illegal += last is not None and last + initial not in ("su", "ua", "au")
                last = initial
                kind = initial if initial in ("s", "u", "a") else "", fault
                kinds.append(same.setdefault(kind, kind))
            cost, audit = cheapest_edits(kinds, settled)
            yield conv_id, numbers.count, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], illegal, cost, audit

    yield from _output(plans(), ["conv_id", *_COUNTS, "audit"])


class _Gaps:
    """Numbers missing between the first and the last of ascending ones."""

    def __init__(self):
        self.count, self.last = 0, None

    def add(self, number: int | None) -> None:
        if number is not None:
            if self.last is not None and number > self.last:
                self.count += number - self.last - 1
            self.last = number


def _apply_repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of the repaired conversations. A plan comes first, then the rows that it edits."""

    def repaired() -> Iterator[tuple]:
        for _, rows in groupby(_rows(batches), key=lambda r: r[0]):
            plan = next(rows)[: len(_COUNTS) + 2]
            audit, last, digest, between = iter(plan[-1]), NOTHING, sha256(), b""
            # After the last row only insertions are left.
            for *_, role, text in chain(rows, [("", "")]):
                for edit in audit:
                    if edit != "D":
                        inserted, speaker = edit == "I", SPEAKER[last]
                        said = role if edit == "K" else ROLES[speaker]
                        digest.update(between + f"{said}:{'' if inserted else text}".encode())
                        between = b"\n"
                        last = SYSTEM if edit == "K" and role[:1] == "s" else speaker
                    if edit != "I":
                        break
            yield *plan, digest.hexdigest()

    yield from _output(repaired(), ["conv_id", *_COUNTS, "audit", "repaired_sha256"])


Arc = tuple[int, str, int, bool]


def arcs(initial: str, fault: int, last: int) -> Iterator[Arc]:
    """Edits of a row by what came before: cost, initial, what comes last then, and whether they take the row."""
    stay = TRUNCATED_COST if fault == TRUNCATED else 0
    yield COSTS["D"], "D", last, True
    yield COSTS["I"], "I", SPEAKER[last], False
    if fault in (SOUND, TRUNCATED):
        if initial == ROLES[SPEAKER[last]][0]:
            yield COSTS["K"] + stay, "K", SPEAKER[last], True
        elif initial == "s" and last == NOTHING:
            yield COSTS["K"] + stay, "K", SYSTEM, True
        yield COSTS["R"] + stay, "R", SPEAKER[last], True


def _end_arcs(last: int) -> Iterator[Arc]:
    """After all rows a conversation may end, if it isn't in the middle of a pair; else a turn is missing."""
    if last in (NOTHING, ASSISTANT):
        yield 0, "", last, True
    yield COSTS["I"], "I", SPEAKER[last], False


def auction(moves: list[list[Arc]], later: tuple[int, ...]) -> list[int]:
    """Converged prices of the nodes before a row, given those of the nodes behind it."""
    prices = [min(later)] * len(moves)  # no arc costs less than nothing, so this is never too much
    for origin in range(len(moves)):
        path = [origin]
        while True:
            best, ahead, goes_on = min((cost + (later if taken else prices)[to], to, taken) for cost, _, to, taken in moves[path[-1]])
            if prices[path[-1]] < best:
                prices[path[-1]] = best
                if len(path) > 1:
                    path.pop()
            elif goes_on:
                break
            else:
                path.append(ahead)
    return prices


class Settled(Remembered):
    """Prices before a row less the smallest, that one, and the first edit on a shortest path from each node.

    Depends on the row's initial and fault (None behind the last row) and the prices behind it.
    """

    def value_of(self, key: tuple[tuple[str, int] | None, tuple[int, ...]]) -> tuple[tuple[int, ...], int, tuple[str, ...]]:
        kind, later = key
        moves = [list(arcs(*kind, last) if kind else _end_arcs(last)) for last in range(4)]
        prices = auction(moves, later)
        edits = [min(edit for cost, edit, to, taken in own if cost + (later if taken else prices)[to] == price) for own, price in zip(moves, prices)]
        return tuple(p - min(prices) for p in prices), min(prices), tuple(edits)


def cheapest_edits(kinds: list[tuple[str, int]], settled: Settled) -> tuple[int, str]:
    """Least cost of repairing rows, given by their roles' initials and faults, and the first such edits in alphabetical order.

    Prices converge from the last row to the first, so each auction ends at a node behind its
    row. Only differences of prices matter to a row, and few occur.
    """
    prices, least, first_edits = settled[None, (0, 0, 0, 0)]
    steps = [first_edits]
    for kind in reversed(kinds):
        prices, more, first_edits = settled[kind, prices]
        least += more
        steps.append(first_edits)
    audit, last = [], NOTHING
    for kind, first_edits in zip([*kinds, None], reversed(steps)):
        while first_edits[last] == "I":
            audit.append("I")
            last = SPEAKER[last]
        edit = first_edits[last]
        audit.append(edit)
        if edit in ("K", "R"):
            last = SYSTEM if edit == "K" and kind[0] == "s" else SPEAKER[last]
    return least + prices[NOTHING], "".join(audit)
