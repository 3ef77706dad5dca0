"""The corpus operators with production parameters, each over its whole table.

Every function takes the session and the folder that holds the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrolink import session
from pyrolink.llm import (
    bpe,
    decontaminate,
    language,
    line_dedup,
    merkle,
    repeats,
    simhash,
    token_counts,
    topk,
    toxicity,
    url_filter,
    whitening,
)


URL_RULES = [
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return session.prepare(spark).read.parquet(f"{data_dir}/{name}.parquet")


def held_out(key: str = "doc_id") -> Column:
    """A fixed quarter of all rows from which no model learns."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def language_model(documents: DataFrame) -> language.Model:
    return language.train(documents.where(~held_out()), "doc_id", "text", "lang")


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that start earlier in the corpus."""
    found = repeats.remove_repeats(table(spark, data_dir, "documents"), length=100)
    return found.select(
        "doc_id",
        "n_bytes",
        F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "spans",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth vector, the five others with the highest inner products."""
    rows = table(spark, data_dir, "embeddings").where(topk.usable("embedding"))
    vectors = rows.select("vec_id", topk.quantized("embedding").alias("v"))
    found = topk.top_k(vectors, vectors.where("vec_id % 50 = 0"), "vec_id", "v", k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of three quarters of them."""
    documents = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    labels = toxicity.sample(labels, "doc_id").withColumn("fold", F.crc32(F.reverse(F.col("doc_id").cast("string"))))
    # The fold that calibrates the score must not have shaped the lexicon.
    taught = labels.where(~toxicity.calibrates("fold"))
    lexicon = toxicity.learn_lexicon(documents.join(F.broadcast(taught), "doc_id"), "text", "toxic")
    rows = session.stored(toxicity.features(documents, lexicon), "toxicity")
    found = toxicity.score(rows, toxicity.train(rows.join(labels, "doc_id"), lexicon, "toxic"))
    return found.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def repeated_line_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the multi-line passages that stand in an earlier document already."""
    out = line_dedup.remove_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))
    return out.select("doc_id", "all_lines", "removed_lines", "text")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document, and whether they contaminate it."""
    found = decontaminate.find(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontaminate.contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
        "spans",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    documents = table(spark, data_dir, "documents")
    found = language.identify(documents, language_model(documents))
    return found.select("doc_id", held_out().alias("held_out"), F.col("lang").alias("lang_pred"), "score", "spans")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is wanted, by rules or else by the words of its host and path."""
    return url_filter.judge(table(spark, data_dir, "pages"), URL_RULES)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    tokens = bpe.encode(table(spark, data_dir, "documents"), decoded=True)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(table(spark, data_dir, "documents"), shingle=3, max_bits=3)
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def document_token_counts(spark: SparkSession, data_dir: str, cache: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 2048.

    ``cache`` names the folder with the counts of earlier runs; without it the
    run starts with none.
    """
    documents = table(spark, data_dir, "documents")
    found = token_counts.count(documents, cache or session.run_root(spark, "token-counts"))
    return found.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Merkle proof of every document, and whether a copy without line feeds in half of them still fits it."""
    changed = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    copy = F.when(changed, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = table(spark, data_dir, "documents").select(
        "doc_id", "source", merkle.leaf(*values, F.col("text")).alias("leaf"), merkle.leaf(*values, copy).alias("copy")
    )
    rows = merkle.manifest(leaves, "source", "doc_id", "leaf", fanout=3)
    return rows.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        merkle.proof(F.col("path")).alias("proof_sha256"),
        merkle.fold(F.col("copy"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector on the 16 leading components of all different vectors, scaled to unit variance."""
    rows = table(spark, data_dir, "embeddings").where(whitening.usable("embedding"))
    found = whitening.whiten(rows.select("vec_id", whitening.quantized("embedding").alias("x")), "vec_id", "x", k=16)
    return found.withColumn("deviation", F.expr("try_cast(deviation AS long)"))
