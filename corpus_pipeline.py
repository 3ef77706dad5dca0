"""From raw documents to training tokens, one stage after the other.

Each stage reads what the one before it has written, so a lost executor costs
at most one stage's work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pyrolink import session
from pyrolink.llm import bpe, decontaminate, language, line_dedup, simhash
from pyrolink.llm.queries import language_model, table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in a known language."""
    return language.confident(docs, language_model(table(spark, sf_dir, "documents")))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of several lines that an earlier document has already."""
    return line_dedup.remove_repeats(docs, counts=False)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one(docs, shingle=3, max_bits=3)


def without_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that benchmark passages contaminate."""
    return decontaminate.clean(docs, table(spark, sf_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    return bpe.encode(docs)


STAGES = [
    ("language ID", known_language),
    ("line dedup", without_repeated_passages),
    ("SimHash near-dedup", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_texts),
    ("BPE encoding", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; stages are written below the shared output folder."""
    docs = table(spark, sf_dir, "documents")
    folder = session.run_root(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        with session.temporary_tables(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
