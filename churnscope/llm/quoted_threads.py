"""Conversations put together from messages that quote each other.

Each message is parsed into its own words and the passages that it quotes, by nesting
level. Quoted sentences, normalised and hashed, are joined to the messages that wrote
them. That gives what each message replies to, and following replies to their start gives
its conversation. Quotes are dropped from the text, since the original is there already.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.llm.text import map_texts
from churnscope.plans.workspace import ensure_checkpoint_dir


_QUOTE = re.compile(r"^[ \t]*((?:>[ \t]?)+)")
#: The line that mail programs put above a quote.
_ATTRIBUTION = re.compile(r"^(On|Am|Le|El)\b.*:\s*$")
_SENTENCE = re.compile(r"(?<=[.!?])\s+")
_NOT_WORD = re.compile(r"[\W_]+")

_PARSED = "message_id long, text string, own array<long>, quoted array<struct<level:int,words:int,sentence:long>>"


def quote_levels(text: str) -> tuple[str, list[tuple[int, str]]]:
    """A message's own text, and its quoted passages with their nesting levels (1: of the message replied to)."""
    own: list[str] = []
    passages: list[tuple[int, list[str]]] = []
    for line in text.split("\n"):
        mark = _QUOTE.match(line)
        if not mark:
            own.append(line)
            continue
        if own and _ATTRIBUTION.match(own[-1]):
            own.pop()
        level = mark[1].count(">")
        if not passages or passages[-1][0] != level:
            passages.append((level, []))
        passages[-1][1].append(line[mark.end() :])
    return "\n".join(own).strip(), [(level, " ".join(lines)) for level, lines in passages]


def _sentences(text: str) -> list[tuple[int, int]]:
    """Words and hash of each sentence, regardless of case, punctuation and line breaks."""
    plain = [_NOT_WORD.sub(" ", s.lower()).strip() for s in _SENTENCE.split(text)]
    return [(s.count(" ") + 1, xxhash.xxh3_64_intdigest(s) - 2**63) for s in plain if s]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("message_id", pa.int64()), ("text", pa.string()), ("own", pa.list_(pa.int64())), ("quoted", pa.list_(pa.struct([("level", pa.int32()), ("words", pa.int32()), ("sentence", pa.int64())])))])
    for batch in batches:
        rows = []
        for message_id, text in zip(batch.column("message_id").to_pylist(), batch.column("text").to_pylist()):
            own, passages = quote_levels(text or "")
            quoted = [{"level": level, "words": words, "sentence": key} for level, passage in passages for words, key in _sentences(passage)]
            rows.append({"message_id": message_id, "text": own, "own": sorted({key for _, key in _sentences(own)}), "quoted": quoted})
        yield pa.RecordBatch.from_pylist(rows, schema)


def reply_threads(messages: DataFrame) -> DataFrame:
    """Link each message to the one it quotes, and gather conversations.

    ``messages`` needs a unique ``message_id`` (integer, rising in time) and ``text``; other
    columns are ignored. A quoted sentence counts for the latest earlier message that wrote
    it. A message replies to the one that wrote most of its quoted words, of the outermost
    level that is found at all; the later one of equals.

    Returns ``conversation_id, message_id, reply_to, depth, text`` for every row. Within a
    conversation, the order of ``message_id`` puts each reply after its original.
    ``conversation_id`` is the id of its first message. A message that quotes nothing known
    starts a conversation. Null texts are empty; a row without an id stands alone.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    given = messages.select(F.col("message_id").cast("long").alias("message_id"), F.col("text").cast("string").alias("text"))
    # Ranges of ids with about as many messages each; a common sentence is so spread over all of them.
    ranges = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parsed = map_texts(given.repartitionByRange(ranges, "message_id"), _parse, _PARSED).withColumn("box", F.spark_partition_id()).checkpoint()
    replies = _replies(parsed.where("message_id is not null"))
    linked = parsed.select("message_id", "text").join(replies, "message_id", "left")
    starts = _starts(linked.where("message_id is not null").select("message_id", "reply_to"))
    out = linked.join(starts, "message_id", "left")
    return out.select("conversation_id", "message_id", "reply_to", F.coalesce("depth", F.lit(0)).alias("depth"), "text")


def _replies(parsed: DataFrame) -> DataFrame:
    """``message_id, reply_to`` of messages with a known quote."""
    wrote = parsed.select(F.explode("own").alias("sentence"), "message_id", "box").distinct()
    asks = parsed.select("message_id", "box", F.inline("quoted")).groupBy("sentence", "box", "message_id", "level").agg(F.sum("words").alias("words"))
    # the latest earlier author in the same range, or else the last one of an earlier range
    both = asks.select("sentence", "box", "message_id", "level", "words", F.lit(None).cast("long").alias("author")).unionByName(
        wrote.select("sentence", "box", "message_id", F.lit(None).cast("int").alias("level"), F.lit(None).cast("long").alias("words"), F.col("message_id").alias("author"))
    )
    earlier = Window.partitionBy("sentence", "box").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    near = both.withColumn("near", F.max("author").over(earlier)).where("level is not null")
    boxes = both.groupBy("sentence", "box").agg(F.max("author").alias("last"))
    before = boxes.withColumn("far", F.max("last").over(Window.partitionBy("sentence").orderBy("box").rowsBetween(Window.unboundedPreceding, -1))).select("sentence", "box", "far")
    found = near.join(before, ["sentence", "box"]).withColumn("reply_to", F.coalesce("near", "far")).where("reply_to is not null")
    votes = found.groupBy("message_id", "level", "reply_to").agg(F.sum("words").alias("words"))
    best = F.max(F.struct(-F.col("level"), F.col("words"), F.col("reply_to").alias("reply_to")))
    return votes.groupBy("message_id").agg(best.alias("best")).select("message_id", F.col("best.reply_to").alias("reply_to"))


def _starts(links: DataFrame) -> DataFrame:
    """First message and number of replies above each message; each turn doubles the distance looked back."""
    now = links.select("message_id", F.coalesce("reply_to", "message_id").alias("up"), F.col("reply_to").isNotNull().cast("int").alias("depth")).checkpoint()
    while True:
        above = now.where("depth > 0").select(F.col("message_id").alias("up"), F.col("up").alias("further"), F.col("depth").alias("more"))
        then = now.join(above, "up", "left").select("message_id", F.coalesce("further", "up").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("further").isNotNull().alias("moved")).checkpoint()
        now = then.select("message_id", "up", "depth")
        if then.where("moved").isEmpty():
            return now.withColumnRenamed("up", "conversation_id")
