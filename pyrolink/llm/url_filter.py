"""Verdicts on URLs from rules and from the words of hosts and paths.

Host names run words together.  A unigram model of the words in the pages
splits them by the Viterbi algorithm, and a multinomial naive Bayes model
scores the words of host and path.  It learns from all hosts: those with one of
a few telling words are examples of unwanted sites, the others of wanted ones,
so words that keep company with the telling ones count as well.

Each distinct host and each distinct pair of host and path words is looked at
once; busy hosts do not weigh on the job.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyrolink import session

#: Words of hosts that offer gambling, drugs, adult content or loans.
TELLING = "adult bet bets casino gambling loan loans pharma pill pills poker porn sex slots spam viagra xxx".split()
LONGEST_WORD = 20
BLOCK_LETTERS = 200


def host(url: str) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, ASCII capitals lower-cased."""
    found = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: str) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of the rules ``(verdict, host/path)`` that fits, as a struct, else null.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    out = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def word_counts(texts: DataFrame, text: str, names: DataFrame) -> DataFrame:
    """``(word, n)``: how often each word stands in pages, tags left out.

    Hosts with hyphens spell their words apart and count as text too.
    """
    plain = F.regexp_replace(F.lower(F.col(text)), r"<[^>]*>", " ")
    found = texts.select(F.explode(F.split(plain, "[^a-z]+")).alias("word"))
    found = found.unionByName(names.where("host like '%-%'").select(F.explode(F.split("host", "[^a-z]+")).alias("word")))
    found = found.where(F.length("word").between(1, LONGEST_WORD))
    return found.groupBy("word").agg(F.count("*").alias("n"))


def _split(part: str, known: dict[str, int], total: int) -> list[str]:
    """The likeliest words of ``part``; unknown ones get less likely with each letter."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(part) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            n = known.get(part[start:end])
            cost = math.log(total / n) if n else math.log(total) + 3.0 * (end - start)
            options.append((best[start][0] + cost, start))
        best.append(min(options))
    words, end = [], len(part)
    while end:
        start = best[end][1]
        words.append(part[start:end])
        end = start
    return words[::-1]


def segmented(names: DataFrame, counts: DataFrame) -> DataFrame:
    """``(host, words)`` for distinct hosts: their parts split into words."""
    total = counts.agg(F.sum("n")).first()[0] or 1
    parts = names.select("host", F.explode(F.array_distinct(F.split("host", "[^a-z]+"))).alias("part")).where("part <> ''")
    distinct = parts.select("part").distinct()
    # Long parts are cut into overlapping blocks first, as every row of an explode copies its text.
    blocks = F.transform(
        F.sequence(F.lit(1), F.length("part"), F.lit(BLOCK_LETTERS)),
        lambda at: F.substring(F.col("part"), at, F.lit(BLOCK_LETTERS + LONGEST_WORD - 1)),
    )
    cut = distinct.select(F.sha2("part", 256).alias("of"), F.explode(blocks).alias("block"))
    lengths = F.explode(F.sequence(F.lit(1), F.least(F.length("block"), F.lit(LONGEST_WORD))))
    cut = cut.select("of", "block", lengths.alias("size"))
    cut = cut.select("of", "block", "size", F.explode(F.sequence(F.lit(1), F.length("block") - F.col("size") + 1)).alias("start"))
    cut = cut.select("of", F.expr("substring(block, start, size)").alias("word")).distinct()
    known = cut.join(counts, "word").groupBy("of").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("known")
    )
    none = F.create_map().cast("map<string,long>")
    known = distinct.withColumn("of", F.sha2("part", 256)).join(known, "of", "left").select(
        "part", F.coalesce("known", none).alias("known")
    )

    @F.pandas_udf("array<string>")
    def split(part: pd.Series, known: pd.Series) -> pd.Series:
        return pd.Series([_split(p, dict(k), total) for p, k in zip(part, known)], dtype=object)

    words = known.select("part", split("part", "known").alias("words"))
    return parts.join(words, "part").groupBy("host").agg(F.flatten(F.collect_list("words")).alias("words"))


def judge(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]],
    key: str = "page_id",
    url: str = "url",
    text: str = "html",
    telling: Sequence[str] = TELLING,
) -> DataFrame:
    """``(key, host, path, rule, verdict, score)`` for every page.

    ``verdict`` is that of the longest rule that fits, else ``block`` where the
    log odds ``score`` of the words are positive and ``allow`` elsewhere.  URLs
    that are null or have no ``://`` have an empty host and path; without words
    the score is 0.
    """
    # Numbers in paths say nothing about a site: each digit counts as the word "0".
    shape = F.array_distinct(F.filter(F.split(F.regexp_replace(F.lower(path(url)), r"\d+", " 0 "), "[^a-z0]+"), lambda w: w != ""))
    urls = pages.select(F.col(key).alias(key), host(url).alias("host"), path(url).alias("path"), F.array_join(shape, " ").alias("shape"))
    names = urls.groupBy("host").agg(F.count("*").alias("pages"))
    hosts = segmented(names, session.stored(word_counts(pages, text, names), "words"))
    kinds = urls.groupBy("host", "shape").count().join(hosts, "host", "left")
    words = F.concat(F.coalesce("words", F.array().cast("array<string>")), F.filter(F.split("shape", " "), lambda w: w != ""))
    told = F.coalesce(F.arrays_overlap("words", F.array(*map(F.lit, telling))), F.lit(False))
    kinds = kinds.select("host", "shape", words.alias("words"), told.alias("unwanted"))

    # Every distinct pair of host and path shape is one example.
    tokens = kinds.select("unwanted", F.explode("words").alias("word"))
    per_word = tokens.groupBy("word").agg(
        F.count_if("unwanted").alias("bad"), F.count_if(~F.col("unwanted")).alias("good")
    )
    bad, good, size = per_word.agg(F.sum("bad"), F.sum("good"), F.count("*")).first()
    n_bad, n = kinds.agg(F.count_if("unwanted"), F.count("*")).first()
    odds = F.log((F.col("bad") + 1) / float((bad or 0) + size + 1)) - F.log((F.col("good") + 1) / float((good or 0) + size + 1))
    prior = math.log((n_bad + 1) / (n - n_bad + 1))
    scores = (
        kinds.select("host", "shape", F.explode("words").alias("word"))
        .join(per_word.select("word", odds.alias("odds")), "word")
        .groupBy("host", "shape")
        .agg((F.sum("odds") + prior).alias("score"))
    )
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    out = urls.join(scores, ["host", "shape"], "left").withColumn("fits", rule)
    score = F.coalesce("score", F.lit(0.0))
    verdict = F.coalesce("fits.verdict", F.when(score > 0, "block").otherwise("allow"))
    return out.select(key, "host", "path", F.col("fits.rule").alias("rule"), verdict.alias("verdict"), score.alias("score"))
