"""A pipeline that turns the documents table into token ids for training.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps; the last returns
their token ids. Every stage works on what the one before wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import benchmark_leaks, byte_pairs, language_id, near_duplicates, secret_scan
from gridcast.llm.storage import save


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text has something in common with a known language."""
    return language_id.with_language(docs, language_id.learned_profiles(docs))


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, and all others."""
    found = near_duplicates.near_duplicates(docs)
    copies = save(found.where("not kept").select("doc_id"), "near_copies")
    # By an exchange of both sides: the copies grow with the corpus.
    return docs.join(copies.hint("merge"), "doc_id", "left_anti").select(docs.columns)


def unleaked(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return benchmark_leaks.without_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, secrets in their texts replaced."""
    forest = secret_scan.train_forest(spark, secret_scan.frequent_words(docs))
    return secret_scan.redact_secrets(docs, forest).withColumn("n_chars", F.length("text").cast("long"))


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids and where in the text each token begins."""
    return byte_pairs.encode_documents(docs, byte_pairs.Vocabulary(spark))


STAGES = [
    ("languages", known_languages),
    ("near-duplicates", distinct_texts),
    ("benchmark passages", unleaked),
    ("secrets", without_secrets),
    ("tokens", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each written to the shared folder and read by the next."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
