"""Removal of repeated passages of several lines.

A document is cut into chunks where a rolling hash over the hashes of
neighbouring lines says so.  The content alone decides, so the same passage is
cut at the same places wherever it stands, and a chunk that stands at an earlier
place of the corpus is removed.  A passage may be shorter than a chunk, or begin
and end inside one.  Short windows of lines find these parts; inside a chunk
that is a copy itself they are not needed, so long copies are compared once and
not window by window.

A chunk or window has at least two lines and ``LEAST_CHARACTERS``, so closing
braces or short answers that many texts share stay where they are.  Blank lines
don't count.  Those of equal hash are compared byte for byte.  All steps are
DataFrame expressions, and only passages whose hash repeats are shuffled with
their text.  Texts are shuffled twice: once to cut out these passages, once to
put the removals back beside their documents.  What is joined grows with the
corpus, so no side is broadcast.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyrolink import session

#: Average number of lines of a chunk.
CHUNK_LINES = 8
#: A window grows up to this many lines to reach the least size.
WINDOW_LINES = 6
LEAST_CHARACTERS = 30


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, however often it is named."""
    return F.transform(F.array(value), use)[0]


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def _document(key: str, text: str) -> Column:
    """What tells documents apart: the key, and the text where keys repeat or are null."""
    return F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text"))


def _passages(lines: Column) -> Column:
    """The chunks and windows of a document.

    ``first`` and ``last`` are the numbers of their outer lines and ``h`` is
    their hash.  Lines from ``start`` to before ``end`` go with them: the blank
    lines after the last, and those at the top of the document with its first.
    """

    def of_filled(filled: Column) -> Column:
        return _let(F.transform(filled, lambda i: _line_digest(F.get(lines, i))), lambda digests: of_digests(filled, digests))

    def of_digests(filled: Column, digests: Column) -> Column:
        n = F.size(filled)

        def passage(first: Column, last: Column, chunk: bool) -> Column:
            return F.struct(
                F.when(first == 0, 0).otherwise(F.get(filled, first)).alias("start"),
                F.coalesce(F.get(filled, last + 1), F.size(lines)).alias("end"),
                F.get(filled, first).alias("first"),
                F.get(filled, last).alias("last"),
                F.xxhash64(F.slice(digests, first + 1, last - first + 1)).alias("h"),
                F.lit(chunk).alias("chunk"),
            )

        def long_enough(first: Column, last: Column) -> Column:
            size = F.aggregate(F.slice(digests, first + 1, last - first + 1), F.lit(0), lambda sum_, d: sum_ + d["size"])
            return (last > first) & (size >= LEAST_CHARACTERS)

        def rolled(i: Column) -> Column:
            return F.xxhash64(F.get(digests, i - 1), F.get(digests, i))

        cuts = F.filter(F.sequence(F.lit(0), n), lambda i: (i == 0) | (i == n) | (F.pmod(rolled(i), F.lit(CHUNK_LINES)) == 0))
        chunks = _let(cuts, lambda cut: F.filter(
            F.transform(F.slice(cut, 1, F.size(cut) - 1), lambda first, i: F.when(
                long_enough(first, F.get(cut, i + 1) - 1), passage(first, F.get(cut, i + 1) - 1, True))),
            lambda c: c.isNotNull(),
        ))
        # The shortest window that ends at each line.
        before = lambda last: F.filter(F.sequence(F.lit(1), F.lit(WINDOW_LINES - 1)), lambda k: (k <= last) & long_enough(last - k, last))
        windows = F.filter(
            F.transform(F.sequence(F.lit(0), n - 1), lambda last: _let(
                F.get(before(last), F.lit(0)), lambda k: F.when(k.isNotNull(), passage(last - k, last, False)))),
            lambda w: w.isNotNull(),
        )
        return F.when(n > 1, F.concat(chunks, windows))

    numbers = F.sequence(F.lit(0), F.size(lines) - 1)
    return _let(F.filter(numbers, lambda i: _filled(F.get(lines, i))), of_filled)


def _filled(line: Column) -> Column:
    return F.trim(line, F.lit(" \t\r")) != ""


def _line_digest(line: Column) -> Column:
    return F.struct(F.xxhash64(line).alias("h"), F.length(F.trim(line, F.lit(" \t\r"))).alias("size"))


def _repeated(docs: DataFrame) -> DataFrame:
    """``(doc, removed)``: the stretches of lines of each document that stand at an earlier place.

    ``docs`` has the columns ``doc`` and ``lines``.  Places are ordered by
    document and line.  A passage never counts as a copy of one that it overlaps.
    """
    passages = docs.select("doc", F.explode(_passages(F.col("lines"))).alias("p")).select("doc", "p.h", "p")
    place = F.struct("doc", "p.first", "p.last")
    often = passages.groupBy("h").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("place")).where("n > 1")
    often = session.stored(often.select("h", "place"), "hashes")
    copied = F.struct("p.*", (F.col("p.chunk") & (place != F.col("place"))).alias("copied"))
    some = passages.join(often.hint("merge"), "h").groupBy("doc").agg(F.collect_set(copied).alias("some"))
    # Windows inside a copied chunk go with it.
    inside = lambda w, c: ~w["chunk"] & (c["first"] <= w["first"]) & (w["last"] <= c["last"])
    needed = _let(
        F.filter("some", lambda c: c["copied"]),
        lambda chunks: F.filter("some", lambda w: ~F.exists(chunks, lambda c: inside(w, c))),
    )
    text = lambda p: F.array_join(F.filter(F.slice("lines", p["first"] + 1, p["last"] - p["first"] + 1), _filled), "\n")
    cut = F.transform(needed, lambda p: F.struct(p.alias("p"), text(p).alias("passage")))
    found = docs.join(some, "doc").select("doc", F.explode(cut).alias("c")).select("doc", "c.p.*", "c.passage")
    found = session.stored(found.drop("chunk", "copied"), "passages")
    place = F.struct("doc", "first", "last")
    earliest = session.stored(found.groupBy("h", "passage").agg(F.min(place).alias("earliest")), "earliest")
    later = found.join(earliest.hint("merge"), ["h", "passage"]).where(
        (F.col("doc") != F.col("earliest.doc")) | (F.col("first") > F.col("earliest.last"))
    )
    return later.groupBy("doc").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("removed"))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", counts: bool = True) -> DataFrame:
    """The documents without the passages that stand at an earlier place already.

    A passage has at least two lines that are not blank and together
    ``LEAST_CHARACTERS``; shorter repeats stay.  Documents are ordered by key,
    null first, then by a hash of their text; rows with the same key and text
    count as one document and stay alike.

    ``text`` holds the lines that are left; other columns stay as they are.  A
    document that loses all lines keeps an empty text, and null becomes an
    empty text.  With ``counts`` the columns ``removed_lines`` and
    ``all_lines`` hold their numbers, in place of input columns of these names.
    """
    repeated = session.stored(_repeated(docs.select(_document(key, text).alias("doc"), _lines(text).alias("lines"))), "removed")
    row = docs.select(F.struct("*").alias("row"), _document(key, text).alias("doc"))
    joined = row.join(repeated.hint("merge"), "doc", "left").select("row", "removed", _lines(f"row.{text}").alias("lines"))
    # Stretches may overlap, but both their starts and their ends ascend.
    kept = F.zip_with(
        F.concat(F.array(F.lit(0)), F.transform("removed", lambda r: r["end"])),
        F.concat(F.transform("removed", lambda r: r["start"]), F.array(F.size("lines"))),
        lambda start, end: F.slice("lines", start + 1, F.greatest(end - start, F.lit(0))),
    )
    left = joined.select("row", F.size("lines").alias("n"), F.flatten(kept).alias("kept"))
    numbers = {
        "removed_lines": F.when(F.col("kept").isNull(), 0).otherwise(F.col("n") - F.size("kept")),
        "all_lines": F.col("n"),
    } if counts else {}
    columns = [
        F.coalesce(F.array_join("kept", "\n"), f"row.`{c}`", F.lit("")).alias(c) if c == text else F.col(f"row.`{c}`")
        for c in docs.columns if c not in numbers
    ]
    return left.select(*columns, *[n.alias(name) for name, n in numbers.items()])
