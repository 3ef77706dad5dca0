"""Toxicity scores from boosted trees over a few dense features.

The lexicon is learned: words and word beginnings that stand in far more toxic
than other documents.  A document's features are its lexicon densities, how
near lexicon words stand to a second person, and its rates of capitals,
punctuation and obfuscated words.  Gradient-boosted trees score them, and an
isotonic regression on rows the trees have not seen turns scores into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyrolink.llm import buffers

FEATURES = [
    "strong_density", "weak_density", "strong_count", "weight", "second_person",
    "near_second_person", "capitals", "punctuation", "obfuscated",
]
#: Second-person pronouns of the languages at hand.
SECOND_PERSON = (
    "you your yours yourself u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos "
    "usted ustedes ti tus vosotros"
).split()
#: Signs and digits that stand for letters in disguised words.
DISGUISE = {"@": "a", "4": "a", "3": "e", "1": "i", "!": "i", "0": "o", "$": "s", "5": "s", "7": "t"}
STEM_BYTES = 5
NEAR = 4  # words

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_PLAIN = buffers.LOWER.copy()
_SIGN = np.zeros(256, bool)
for _sign, _stands_for in DISGUISE.items():
    _PLAIN[ord(_sign)] = ord(_stands_for)
    _SIGN[ord(_sign)] = True
_MARK = np.zeros(256, bool)
_MARK[[ord(c) for c in "!?*#$%&@"]] = True


class Lexicon(NamedTuple):
    terms: np.ndarray  # sorted hashes
    weights: np.ndarray  # log odds of a toxic document


class Model(NamedTuple):
    lexicon: Lexicon
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float  # of toxic rows, the score where nothing can be learned


def _terms(column: pa.Array):
    """Words of a slice: per word two hashes, whole and beginning, and whether it was disguised."""
    data, at = buffers.utf8(column)
    raw, starts = buffers.padded(data, at)
    # A sign counts as a letter between two letters only.
    inside = _SIGN[raw]
    inside[1:-1] &= _LETTER[raw[:-2]] & _LETTER[raw[2:]]
    inside[[0, -1]] = False
    buf = np.where(inside, _PLAIN[raw], buffers.LOWER[raw])
    begin, end, count = buffers.words(_LETTER[raw] | inside, starts)
    whole = buffers.word_hashes(buf, begin, end)
    stem = buffers.word_hashes(buf, begin, np.minimum(end, begin + STEM_BYTES)) ^ np.uint64(1)
    hidden = np.diff(np.concatenate([[0], np.cumsum(inside)])[np.column_stack([begin, end])], axis=1)[:, 0] > 0
    return raw, starts, count, whole, stem, hidden


def sample(labels: DataFrame, key: str, rows: int = 20_000) -> DataFrame:
    """At most ``rows`` labels, chosen by a hash of ``key``.

    The bound keeps labels small enough to be sent to the tasks that read the
    texts, so that texts need not be shuffled to learn from them.
    """
    return labels.orderBy(F.xxhash64(key), key).limit(rows)


def learn_lexicon(labelled: DataFrame, text: str, label: str, terms: int = 5000) -> Lexicon:
    """The up to ``terms`` words and word beginnings that tell toxic documents most clearly.

    A term counts once a document.  It must stand in at least five toxic
    documents and be five times as frequent there as in others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in buffers.slices(batches, "text", 16 << 20):
            _, _, count, whole, stem, _ = _terms(part.column("text"))
            doc = np.repeat(np.arange(part.num_rows), count)
            by = np.lexsort((np.tile(doc, 2), term := np.concatenate([whole, stem])))
            term, doc = term[by], np.tile(doc, 2)[by]
            once = np.ones(len(term), bool)
            once[1:] = (term[1:] != term[:-1]) | (doc[1:] != doc[:-1])
            term, toxic = term[once], part.column("label").to_numpy(zero_copy_only=False)[doc[once]]
            edge = np.flatnonzero(np.diff(term, prepend=term[:1] + np.uint64(1)))
            n_toxic = np.add.reduceat(toxic.astype(np.int64), edge) if len(edge) else edge
            n = np.diff(edge, append=len(term))
            yield pa.RecordBatch.from_arrays(
                [pa.array(term[edge].view(np.int64)), pa.array(n_toxic), pa.array(n - n_toxic)], ["term", "toxic", "other"]
            )

    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"))
    n_toxic, n_other = rows.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    odds = F.log((F.col("toxic") + 0.5) / (n_toxic or 1)) - F.log((F.col("other") + 0.5) / (n_other or 1))
    chosen = (
        rows.mapInArrow(run, "term long, toxic long, other long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where("toxic >= 5")
        .withColumn("weight", odds)
        .where(F.col("weight") > float(np.log(5)))
        .orderBy(F.desc(F.col("weight") * F.sqrt("toxic")), "term")
        .limit(terms)
        .toPandas()
    )
    hashes = chosen["term"].to_numpy().astype(np.int64).view(np.uint64)
    by = np.argsort(hashes)
    return Lexicon(hashes[by], chosen["weight"].to_numpy(np.float64)[by])


def features(docs: DataFrame, lexicon: Lexicon, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, *FEATURES)`` for every document; all zero for texts without words."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weights = shared.value
        ends = np.cumsum([len(w) + 1 for w in SECOND_PERSON])
        joined = np.frombuffer(" ".join([*SECOND_PERSON, ""]).encode(), np.uint8)
        person = np.sort(buffers.word_hashes(joined, ends - [len(w) + 1 for w in SECOND_PERSON], ends - 1))

        def weigh(h: np.ndarray) -> np.ndarray:
            if not len(terms):
                return np.zeros(len(h))
            at = np.minimum(np.searchsorted(terms, h), len(terms) - 1)
            return np.where(terms[at] == h, weights[at], 0.0)

        for part in buffers.slices(batches, "text"):
            raw, starts, count, whole, stem, hidden = _terms(part.column("text"))
            doc = np.repeat(np.arange(part.num_rows), count)
            weight = np.maximum(weigh(whole), weigh(stem))
            strong, you = weight > np.log(50), person[np.minimum(np.searchsorted(person, whole), len(person) - 1)] == whole
            seen = np.concatenate([[0], np.cumsum(you)])
            first = (np.cumsum(count) - count)[doc]
            place = np.arange(len(doc))
            near = seen[np.minimum(place + NEAR + 1, first + count[doc])] > seen[np.maximum(place - NEAR, first)]
            total = lambda x: np.bincount(doc, weights=x, minlength=part.num_rows)
            of_bytes = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[starts])
            words, size = np.maximum(count, 1), np.maximum(np.diff(starts) - 1, 1)
            values = [
                total(strong) / words, total(weight > 0) / words, total(strong), total(weight) / words, total(you) / words,
                total(near & (weight > 0)) / words, of_bytes((raw >= 0x41) & (raw <= 0x5A)) / size, of_bytes(_MARK[raw]) / size,
                total(hidden) / words,
            ]
            yield pa.RecordBatch.from_arrays([part.column("key"), *map(pa.array, values)], ["key", *FEATURES])

    return buffers.map_texts(docs, key, text, run, ", ".join(f"{f} double" for f in FEATURES))


def calibrates(fold: str) -> Column:
    """Whether a labelled row serves the calibration, by its ``fold`` (a whole number)."""
    return F.pmod(fold, F.lit(5)) == 0


def train(rows: DataFrame, lexicon: Lexicon, label: str, trees: int = 20) -> Model:
    """Fit trees on four fifths of the labelled feature rows and the calibration on the rest.

    ``rows`` has the columns of :data:`FEATURES`, ``label`` (0 or 1) and
    ``fold``, a whole number.
    """
    share, n = rows.agg(F.avg(label), F.countDistinct(label)).first()
    if n < 2:
        return Model(lexicon, None, None, share or 0.0)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="vector").transform(rows)
    vectors = vectors.select("vector", F.col(label).cast("double").alias("label"), calibrates("fold").alias("calibrates"))
    vectors = vectors.persist()
    booster = GBTClassifier(featuresCol="vector", maxIter=trees, maxDepth=3, stepSize=0.3, seed=1)
    fitted = booster.fit(vectors.where("not calibrates"))
    judged = fitted.transform(vectors.where("calibrates")).select("label", vector_to_array("probability")[1].alias("raw"))
    some = judged.agg(F.countDistinct("label")).first()[0] == 2
    calibration = IsotonicRegression(featuresCol="raw").fit(judged) if some else None
    vectors.unpersist()
    return Model(lexicon, fitted, calibration, share)


def score(rows: DataFrame, model: Model) -> DataFrame:
    """Add the column ``score``, the probability that a document is toxic, to feature rows."""
    if model.trees is None:
        return rows.withColumn("score", F.lit(float(model.share)))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="vector").transform(rows)
    out = model.trees.transform(vectors).withColumn("raw", vector_to_array("probability")[1])
    if model.calibration is not None:
        out = model.calibration.setPredictionCol("calibrated").transform(out)
        # Isotonic steps tie many rows; a trace of the raw score keeps their order.
        out = out.withColumn("score", 0.999 * F.col("calibrated") + 0.001 * F.col("raw"))
    else:
        out = out.withColumn("score", F.col("raw"))
    return out.select(*rows.columns, "score")
