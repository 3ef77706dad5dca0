"""Toxicity of small texts; insults and labels are made up for the test."""

import random

from pyspark.sql import functions as F

from pyrolink.llm import toxicity

COLUMNS = "doc_id long, text string, toxic int, score string"


def rows(n, seed):
    rng = random.Random(seed)
    words = [f"word{c}" for c in "abcdefghijklmnop"] + ["you", "the"]
    for i in range(n):
        text = rng.choices(words, k=rng.randint(5, 60))
        toxic = i % 4 == 0
        if toxic:
            text[rng.randrange(len(text))] = rng.choice(["Grumblor", "grumbloresque", "snarfel", "gr0mblor"])
        yield i, " ".join(text), int(toxic), "x"


def test_held_out_accuracy_and_odd_texts(spark):
    labelled = spark.createDataFrame(rows(800, 1), COLUMNS)
    sample = toxicity.sample(labelled, "doc_id", 600)
    assert sample.count() == 600
    lexicon = toxicity.learn_lexicon(sample, "text", "toxic")
    fit = toxicity.features(sample, lexicon).join(sample.select("doc_id", "toxic"), "doc_id").withColumn("fold", F.col("doc_id"))
    model = toxicity.train(fit, lexicon, "toxic", trees=5)
    fresh = list(rows(200, 2)) + [(900, None, None, None), (901, "", None, "y"), (902, "! " * 5, None, None), (903, "ha" * 90_000, None, None)]
    found = {r.doc_id: r.score for r in toxicity.score(toxicity.features(spark.createDataFrame(fresh, COLUMNS), lexicon), model).collect()}
    assert len(found) == len(fresh) and all(0 <= s <= 1 for s in found.values())
    right = sum((found[i] >= 0.3) == bool(toxic) for i, _, toxic, _ in fresh[:200])
    assert right >= 190
    assert max(found[i] for i in range(900, 904)) < 0.3


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], COLUMNS)
    lexicon = toxicity.learn_lexicon(none, "text", "toxic")
    fit = toxicity.features(none, lexicon).withColumn("toxic", F.lit(0)).withColumn("fold", F.lit(0))
    model = toxicity.train(fit, lexicon, "toxic")
    docs = spark.createDataFrame([(1, "some text", 0, None)], COLUMNS)
    assert toxicity.score(toxicity.features(docs, lexicon), model).first().score == 0
