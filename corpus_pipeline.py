"""Prepare a corpus of documents for training, stage by stage.

Each stage takes the documents that the one before it kept, as (spark, docs, data_dir), and returns what it keeps.  ``run``
writes each stage's result as Parquet and reads it again, so that a lost executor costs no more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerscope.llm.contamination import drop_contaminated
from sellerscope.llm.jobs import table
from sellerscope.llm.near_duplicates import drop_near_duplicates
from sellerscope.llm.quality import drop_bad
from sellerscope.llm.secrets import without_secrets
from sellerscope.llm.tokens import encode_texts, share_ranks
from sellerscope.session import run_dir


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the learned quality rules keep."""
    return drop_bad(docs, table(spark, data_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not contaminated with benchmark passages."""
    return drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with each secret in a text replaced by its kind; ``n_chars`` is the new length."""
    clean = without_secrets(F.col("text"), share_ranks(spark))
    masked = docs.select(F.struct("*").alias("doc"), clean.alias("clean"))
    changed = F.col("clean") != F.col("doc.text")
    new = {"text": F.col("clean"), "n_chars": F.when(changed, F.length("clean").cast("long")).otherwise(F.col("doc.n_chars"))}
    return masked.select(*[new.get(name, F.col(f"doc.`{name}`")).alias(name) for name in docs.columns])


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their token ids."""
    return encode_texts(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_copies),
    ("secrets", mask_secrets),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``data_dir``."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
