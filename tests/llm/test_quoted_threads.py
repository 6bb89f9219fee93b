"""Messages made up for the test."""

import random

from churnscope.llm.quoted_threads import quote_levels, reply_threads


def test_levels():
    text = "I agree.\nOn Monday Ann wrote:\n> Shall we?\n> > Let us meet.\n>> Soon.\nBye"
    assert quote_levels(text) == ("I agree.\nBye", [(1, "Shall we?"), (2, "Let us meet. Soon.")])


def test_threads(spark):
    rows = [
        (1, "Let us meet at noon. Bring the maps."),
        (2, "Where shall we meet then?\n> let us meet\n> at noon."),
        (3, "At the old mill.\n> Where shall we meet then?\n>> Let us meet at noon."),
        (4, "Let us meet at noon. Bring the maps."),
        (5, "I can't.\n> > Let us meet at noon.\n> This was never written."),
        (6, None),
        (7, "> quoted from elsewhere"),
        (None, "> Let us meet at noon."),
        (90_000, "Late.\n> At the old mill."),
    ]
    found = {r.message_id: (r.conversation_id, r.reply_to, r.depth) for r in reply_threads(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert found == {1: (1, None, 0), 2: (1, 1, 1), 3: (1, 2, 2), 4: (4, None, 0), 5: (4, 4, 1), 6: (6, None, 0), 7: (7, None, 0), None: (None, None, 0), 90_000: (1, 3, 3)}


def test_common_sentences_lead_to_their_latest_author(spark):
    rng = random.Random(3)
    said = ["Thank you very much for this.", "We can meet at the mill.", "That is a rather good idea."]
    rows, latest, expected = [], {}, {}
    for k in sorted(rng.sample(range(10**9), 300)):
        own, quoted = rng.choice(said), rng.choice([None, *said])
        rows.append((k, own + (f"\n> {quoted}" if quoted else "")))
        expected[k] = latest.get(quoted)
        latest[own] = k
    found = reply_threads(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {r.message_id: r.reply_to for r in found} == expected
