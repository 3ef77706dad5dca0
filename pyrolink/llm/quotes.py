"""Conversations from messages that quote each other.

Lines are parsed by their level of quotation.  Every quoted passage is
normalised, hashed and joined to the message that wrote it, which makes the
quoting message a reply to it.  Replies link into conversations, in which each
message appears with its own words only, without quotations.

All steps are DataFrame expressions.  A passage that many messages wrote counts
as the words of the latest before the reply, and what else the reply quotes
decides between several writers; so common phrases do not multiply rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pyrolink import session

#: Marks of quotation at the start of a line.
MARKS = r"^((?:[ \t]*>)+)[ \t]?"
#: A line that only introduces a quotation, in the languages at hand.
INTRODUCTION = r"(?i)^.{0,200}\b(wrote|schrieb|a écrit|escribió)\s*:\s*$"


def passages(text: Column) -> Column:
    """Lines of a text as ``array<struct<level, line, passage>>``; level 0 is the writer's own.

    ``passage`` is the line in lower case with single blanks.
    """

    def line(x: Column) -> Column:
        own = F.regexp_replace(x, MARKS, "")
        return F.struct(
            F.length(F.regexp_replace(F.regexp_extract(x, MARKS, 1), "[^>]", "")).alias("level"),
            own.alias("line"),
            F.lower(F.trim(F.regexp_replace(own, r"\s+", " "))).alias("passage"),
        )

    return F.transform(F.split(F.coalesce(text, F.lit("")), "\r?\n", -1), line)


def own_words(lines: Column) -> Column:
    """The writer's own lines, without introductions of quotations and outer blank lines."""
    own = F.filter(lines, lambda x: (x["level"] == 0) & ~F.rlike(x["line"], F.lit(INTRODUCTION)))
    return F.trim(F.array_join(F.transform(own, lambda x: x["line"]), "\n"), F.lit(" \n\r\t"))


def _postings(lines: Column, shift: int) -> Column:
    """What a message wrote (``shift`` 0) or quotes (``shift`` 1), as ``array<struct<h, size, level>>``.

    There is one entry for each line, one for all words of the level ``shift``
    as a block, and one for this block with each line quoted below it.  So a
    quotation and its source have the same entries.
    """
    said = F.filter(lines, lambda x: (x["passage"] != "") & ~F.rlike(x["line"], F.lit(INTRODUCTION)))

    def entry(level: Column, passage: Column, *parts: Column) -> Column:
        h = F.unhex(F.sha2(F.concat_ws("\n", *parts, passage), 256))
        return F.struct(h.alias("h"), F.length(passage).alias("size"), level.alias("level"))

    def entries(x: Column) -> Column:
        block = F.array_join(F.transform(F.filter(x, lambda y: y["level"] == shift), lambda y: y["passage"]), "\n")

        def of(block: Column) -> Column:
            digest = F.sha2(block, 256)
            single = F.filter(x, lambda y: (y["level"] > 0) if shift else (y["level"] == 0))
            below = F.filter(x, lambda y: (y["level"] > shift) & (block != ""))
            return F.concat(
                F.transform(single, lambda y: entry(y["level"], y["passage"], F.lit("line"))),
                F.transform(F.filter(F.array(block), lambda b: b != ""), lambda b: entry(F.lit(shift), b, F.lit("block"))),
                F.transform(
                    below,
                    lambda y: entry(F.lit(shift), y["passage"], digest, (y["level"] - shift).cast("string")),
                ),
            )

        return F.transform(F.array(block), of)[0]

    return F.array_distinct(F.transform(F.array(said), entries)[0])


def _latest_before(entries: DataFrame) -> DataFrame:
    """``(at, level, source)``: for every quoted entry the latest message before ``at`` that wrote the same.

    Messages are dealt into spans of time, which salt the entries: the latest
    writer is looked for inside the span, else taken from the spans before.
    """
    source = F.when(F.col("wrote"), F.col("at"))
    span = Window.partitionBy("h", "span")
    # Of one message, what it quotes comes before what it wrote.
    inside = span.orderBy("at", "wrote").rowsBetween(Window.unboundedPreceding, -1)
    near = entries.withColumn("near", F.last(source, ignorenulls=True).over(inside)).where("not wrote")
    spans = entries.groupBy("h", "span").agg(F.max(source).alias("newest"))
    before = Window.partitionBy("h").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    far = spans.select("h", "span", F.last("newest", ignorenulls=True).over(before).alias("far")).where("far is not null")
    found = near.join(far, ["h", "span"], "left").select("at", "level", F.coalesce("near", "far").alias("source"))
    return found.where("source is not null")


def replies(messages: DataFrame, key: str, order: str, text: str) -> DataFrame:
    """``(key, parent)``: for every message with a known quotation, the message that it answers.

    Each quoted line, the quoted block and the block with what it quotes itself
    name the latest earlier message that wrote the same.  Of these messages,
    the one at the lowest level of quotation counts, then the one that shares
    most characters with all that is quoted, then the latest.  Messages are
    ordered by ``order`` and key.  Passages are compared by SHA-256.
    """
    at = F.struct(F.col(order).alias("order"), F.col(key).alias("key"))
    lines = messages.select(at.alias("at"), passages(F.col(text)).alias("lines"))
    posted = lines.select("at", _postings(F.col("lines"), 0).alias("own"), _postings(F.col("lines"), 1).alias("quoted"))
    spans = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    posted = session.stored(posted.repartitionByRange(spans, "at").withColumn("span", F.spark_partition_id()), "postings")
    entries = [
        posted.select("at", "span", F.lit(wrote).alias("wrote"), F.explode(c).alias("e")).select("at", "span", "wrote", "e.h", "e.level")
        for c, wrote in (("own", True), ("quoted", False))
    ]
    found = _latest_before(entries[0].unionByName(entries[1])).groupBy("at", "source").agg(F.min("level").alias("level"))
    plain = lambda c: F.transform(c, lambda e: F.struct(e["h"].alias("h"), e["size"].alias("size")))
    own = posted.select(F.col("at").alias("source"), plain("own").alias("own"))
    shared = F.array_intersect(plain("quoted"), "own")
    scored = found.join(own, "source").join(posted.select("at", "quoted"), "at").select(
        "at", "source", "level", F.aggregate(shared, F.lit(0), lambda n, e: n + e["size"]).alias("size")
    )
    best = scored.groupBy("at").agg(F.max(F.struct(-F.col("level"), F.col("size"), F.col("source").alias("source"))).alias("best"))
    return best.select(F.col("at.key").alias(key), F.col("best.source.key").alias("parent"))


def conversations(messages: DataFrame, key: str = "message_id", order: str = "sent", text: str = "text") -> DataFrame:
    """Every message with its conversation, its place there and its own words.

    Adds ``conversation`` (the key of the first message), ``parent`` (the key
    of the message that it answers, else null) and ``depth`` (answers between
    it and the first message), and replaces ``text`` by the writer's own words.
    Rows come in the order of conversation, depth, ``order`` and key.  Null
    texts become empty; a message without known quotations begins a
    conversation.  Repeated rows count once; rows without a key or order are
    left out, as nothing can refer to them.  Input columns named like the three
    new ones are replaced.
    """
    messages = messages.where(F.col(key).isNotNull() & F.col(order).isNotNull()).dropDuplicates([key])
    asked = messages.select(F.col(key).alias("id"), F.col(order).alias("sent"), F.col(text).alias("text"))
    parent = session.stored(replies(asked, "id", "sent", "text").withColumnRenamed("id", "at"), "replies")
    # Every round doubles the distance that a message looks back; those that
    # have reached the first message of their conversation rest.
    reach = parent.select("at", F.col("parent").alias("up"), F.lit(1).alias("steps"), F.lit(True).alias("open"))
    while not reach.where("open").isEmpty():
        above = reach.select(F.col("at").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"))
        moved = reach.where("open").join(above, "up", "left").select(
            "at",
            F.coalesce("next", "up").alias("up"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.col("next").isNotNull().alias("open"),
        )
        reach = session.stored(reach.where("not open").unionByName(moved), "conversations")
    roots = reach.join(parent, "at").select(F.struct("at", "up", "steps", "parent").alias("thread"))
    rows = messages.select(F.struct("*").alias("row"), F.col(key).alias("id"), F.col(order).alias("place"))
    out = rows.join(roots, F.col("id") == F.col("thread.at"), "left").withColumns(
        {"first": F.coalesce("thread.up", "id"), "steps": F.coalesce("thread.steps", F.lit(0))}
    )
    new = {"conversation": F.col("first"), "depth": F.col("steps"), "parent": F.col("thread.parent")}
    kept = [c for c in messages.columns if c not in new]
    return out.orderBy("first", "steps", "place", "id").select(
        *[column.alias(name) for name, column in new.items()],
        *[own_words(passages(F.col(f"row.`{c}`"))).alias(c) if c == text else F.col(f"row.`{c}`") for c in kept],
    )
