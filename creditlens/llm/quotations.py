"""Conversations rebuilt from messages that quote each other.

Replies repeat what they answer behind ``>`` signs. A quoted passage is found again, by
the hash of its normalised words, in the message it was first written in; that links each
reply to its original.
"""

from __future__ import annotations

import re
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.llm.encoding import runs
from creditlens.llm.workspace import with_position, written

QUOTE = re.compile(r"\s{0,3}((?:>[ \t]?)+)")
LINE_END = re.compile(r"\r\n|\r|\n")  # form feeds and the like stay inside a line, as in mail programs


def levels(text: str) -> list[tuple[int, str]]:
    """(quote level, passage) for each run of lines of one level, top to bottom; an empty line also ends a passage."""
    found, open_ = [], False
    for line in LINE_END.split(text):
        mark = QUOTE.match(line)
        level, words = (mark[1].count(">"), line[mark.end() :]) if mark else (0, line)
        if not words.strip():
            open_ = False
        elif open_ and found[-1][0] == level:
            found[-1][1].append(words)
        else:
            found.append((level, [words]))
            open_ = True
    return [(level, "\n".join(lines)) for level, lines in found]


def passage_key(*texts: str) -> int:
    """64-bit hash of texts without regard to case and white space."""
    normal = "\0".join(" ".join(x.split()).casefold() for x in texts)
    return int.from_bytes(blake2b(normal.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def dissect(text: str) -> tuple[str, list[int], list[int]]:
    """A message's own words, the keys it can be quoted by and the keys of what it quotes, surest first.

    The surest key joins a text with the one it answers, so that replies to messages with equal
    words are told apart; then come whole texts and single passages. Text quoted at deeper levels
    follows level by level: it counts where nothing nearer is found.
    """
    found: dict[int, list[str]] = {}
    for level, passage in levels(text):
        found.setdefault(level, []).append(passage)
    at = {level: "\n\n".join(passages) for level, passages in found.items()}
    keys = {
        level: [passage_key(at[level], at.get(level + 1, "")), passage_key(at[level]), *map(passage_key, passages)]
        for level, passages in found.items()
    }
    quoted = [key for level in sorted(keys) if level for key in keys[level]]
    return at.get(0, ""), list(dict.fromkeys(keys.get(0, []))), list(dict.fromkeys(quoted))


def _latest_before(marks: DataFrame) -> DataFrame:
    """For every quoting row, the latest message before it that has the same key.

    ``marks``: key, message_id, wanted (null for an original, else the key's rank in the
    reply). Rows are sorted by key and message over range partitions, so even a passage found in a
    third of all messages is spread over tasks; what a range needs from those before it is
    one row per range.
    """
    sorted_ = written(
        marks.repartitionByRange("key", "message_id", "wanted").select("*", F.spark_partition_id().alias("part")), "quotations"
    )
    own = Window.partitionBy("part", "key").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    original = F.when(F.col("wanted").isNull(), F.col("message_id"))
    tails = sorted_.groupBy("key", "part").agg(F.max(original).alias("last"))
    # Only keys that reach over the end of a range are in several parts: fewer rows than there are parts, twice.
    crossing = tails.withColumn("parts", F.count("*").over(Window.partitionBy("key"))).where("parts > 1")
    earlier = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = crossing.select("key", "part", F.max("last").over(earlier).alias("carried"))
    return (
        sorted_.withColumn("found", F.max(original).over(own))
        .where("wanted is not null")
        .join(F.broadcast(carried), ["key", "part"], "left")
        .select("message_id", "wanted", F.coalesce("found", "carried").alias("original"))
        .where("original is not null")
    )


def _first_messages(links: DataFrame) -> DataFrame:
    """The message that started the conversation of every reply (message_id, reply_to), as message_id and root.

    Each round doubles how far a reply looks back, so the longest conversation takes about
    log2(its length) rounds. Replies that have reached the start take no part in later ones.
    """
    replies = links.select(F.col("message_id").alias("reply_to"), F.lit(True).alias("open"))
    marked = links.join(replies, "reply_to", "left").select(
        "message_id", F.col("reply_to").alias("root"), F.coalesce("open", F.lit(False)).alias("open")
    )
    seen = moved = written(marked, "looking-back")
    while not moved.where("open").isEmpty():
        above = seen.select(F.col("message_id").alias("root"), F.col("root").alias("higher"), "open")
        further = moved.where("open").select("message_id", "root").join(above, "root")
        moved = written(further.select("message_id", F.col("higher").alias("root"), "open"), "looking-back")
        seen = seen.where("not open").unionAll(moved)
    return seen.select("message_id", "root")


def link_quotations(messages: DataFrame) -> DataFrame:
    """Conversations from single messages (message_id, role, text), where a later message has a larger message_id.

    Returns one row per message: conversation_id (the smallest message_id in it), position
    (from 0; replies always follow what they answer), message_id, reply_to (null for the
    first), role and text without its quotes. A message that quotes several others answers
    the one behind its surest key, at the nearest quote level that can be found; of originals
    with equal words the latest before the reply counts. Messages whose quotes can't be found
    start a conversation. A null text is
    empty. Rows without a message_id are left out; repeated ids count as one message each.
    """
    kind = pa.struct([("own", pa.string()), ("keys", pa.list_(pa.int64())), ("quoted", pa.list_(pa.int64()))])

    @F.arrow_udf("own string, keys array<long>, quoted array<long>")
    def parts(texts: pa.Array) -> pa.Array:
        return pa.array([dict(zip(("own", "keys", "quoted"), dissect(x or ""))) for run in runs(texts) for x in run.to_pylist()], kind)

    rows = messages.where("message_id is not null").select("message_id", "role", parts.asNondeterministic()("text").alias("parts"))
    rows = written(rows.select("message_id", "role", "parts.*"), "messages")
    originals = rows.select(F.explode("keys").alias("key"), "message_id", F.lit(None).cast("int").alias("wanted"))
    replies = rows.select(F.posexplode("quoted").alias("wanted", "key"), "message_id").select("key", "message_id", "wanted")
    links = written(
        _latest_before(originals.unionAll(replies)).groupBy("message_id").agg(F.min_by("original", "wanted").alias("reply_to")), "replies"
    )
    threaded = (
        rows.join(links, "message_id", "left")
        .join(_first_messages(links), "message_id", "left")
        .select(F.coalesce("root", "message_id").alias("conversation_id"), "message_id", "reply_to", "role", F.col("own").alias("text"))
    )
    placed = with_position(threaded, "conversation_id", "message_id", name="place")
    first = placed.groupBy("conversation_id").agg(F.min("place").alias("first"))
    return placed.join(first, "conversation_id").select(
        "conversation_id", (F.col("place") - F.col("first")).alias("position"), "message_id", "reply_to", "role", "text"
    )
