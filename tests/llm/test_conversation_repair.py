"""Repairs compared with a search by cost and then alphabet. All turns are made up."""

import heapq
import random
from hashlib import sha256

from churnscope.llm.conversation_repair import repair_conversations

ROLES = {"u": "user", "a": "assistant"}


def _repaired(rows):
    """Counts, cost, audit and digest for ordered rows ``turn, role, text``."""
    seen, faults = set(), []
    for _, role, text in rows:
        body = text.rstrip(" \t\n\x0b\f\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    turns = [t for t, *_ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    heap, done = [(0, "", 0, "", [])], set()
    while True:
        cost, audit, k, last, out = heapq.heappop(heap)
        if (k, last) in done:
            continue
        done.add((k, last))
        if k == len(rows) and last in ("", "a"):
            counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
            return gaps, *counts, illegal, cost, audit, sha256("\n".join(out).encode()).hexdigest()
        speaker = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 3, audit + "I", k, speaker, [*out, ROLES[speaker] + ":"]))
        if k < len(rows):
            _, role, text = rows[k]
            heapq.heappush(heap, (cost + 4, audit + "D", k + 1, last, out))
            if faults[k] in ("", "truncated"):
                more = 3 * (faults[k] == "truncated")
                if role[:1] == speaker or role[:1] == "s" and not last:
                    heapq.heappush(heap, (cost + more, audit + "K", k + 1, role[:1], [*out, f"{role}:{text}"]))
                heapq.heappush(heap, (cost + 3 + more, audit + "R", k + 1, speaker, [*out, f"{ROLES[speaker]}:{text}"]))


def test_repairs_equal_a_search(spark):
    rng = random.Random(2)
    table = []
    for conv_id in [None, *range(250)]:
        for _ in range(rng.choice([1, 2, 3, 6, 12, 40 if conv_id == 7 else 5])):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = rng.choice(["Yes.", "No?", "Well", "", " \n", None, "é" * 70 + ".", "é" * 70 + "!", "Then go! "])
            table.append((conv_id, rng.choice([None, *range(9)]), role, text, "x", 0))
    names = "conv_id long, turn long, role string, text string, audit string, cost int"
    ids = spark.createDataFrame([(999,), (3,), (None,)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in repair_conversations(spark.createDataFrame(table, names), ids).collect()}
    expected = {999: _repaired([])}
    for conv_id in {row[0] for row in table}:
        rows = [(turn, " " if role is None else role, " " if text is None else text) for of, turn, role, text, *_ in table if of == conv_id]
        short = lambda text: (text[:64], sha256(text.encode()).digest())
        expected[conv_id] = _repaired(sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], short(r[2]))))
    assert found == expected


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_conversations(none).count() == 0
