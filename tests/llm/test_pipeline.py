"""All stages of the corpus pipeline, on documents made up for the test."""

import random

import corpus_pipeline
from pyrolink.llm import bpe

ENGLISH = "the garden was quiet and they were walking slowly through the woods with nothing left to say about winter".split()
GERMAN = "der garten war still und sie gingen langsam durch den wald ohne noch etwas über den winter zu sagen".split()


def test_stages_keep_what_is_clean(spark, tmp_path):
    rng = random.Random(3)
    line = lambda words: " ".join(rng.choices(words, k=12))
    text = lambda words, n=8: "\n".join(line(words) for _ in range(n))
    fine = [text(ENGLISH if i % 2 else GERMAN) for i in range(60)]
    passage, item = text(ENGLISH, 4), " ".join(f"question{i}" for i in range(30))
    rows = [(i, t, "en" if i % 2 else "de") for i, t in enumerate(fine)]
    rows += [
        (100, fine[0], "de"), (101, None, None), (102, "12 -- 34", None), (103, "", "en"),
        (104, f"{text(ENGLISH)}\n{item}", "en"), (105, f"{text(ENGLISH)}\n{passage}", "en"), (106, f"{passage}\n{text(GERMAN)}", "de"),
        (None, text(ENGLISH), "en"), (107, f"{text(ENGLISH, 4)}\n{text(GERMAN, 4)}", None),
    ]
    docs = spark.createDataFrame(
        [(k, t, lang, "web", len(t or ""), "extra", 7) for k, t, lang in rows],
        "doc_id long, text string, lang string, source string, n_chars long, all_lines string, row int",
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    before = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = stage(spark, before, str(tmp_path))
        assert before.columns == docs.columns, name

    found = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # Of the copies, which line dedup has emptied, one empty document is left.
    assert found.pop(100) == []
    assert set(found) == {*range(60), None, 105, 106, 107}
    with open(bpe.default_path(), encoding="utf-8") as f:
        codec = bpe.Codec(f.read())
    left = codec.tokenizer.decode(found[106])
    assert left == rows[66][1][len(passage) + 1 :]
