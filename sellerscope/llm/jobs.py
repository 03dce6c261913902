"""Corpus jobs: each takes a session and the folder of a corpus's tables and returns one row per document.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text) and ``labels`` (doc_id,
quality, toxic).  Digests are lowercase hex SHA-256.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerscope.llm import contamination, language, licenses, near_duplicates, near_vectors, personal_data, phrases, quality, repeats, secrets, tokens
from sellerscope.llm.spans import count_of, listed


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the corpus."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again: number of tokens, digest of the ids and of the decoded bytes."""
    encoded = tokens.encode_texts(table(spark, data_dir, "documents").select("doc_id", "text"))
    decoded = tokens.decode_ids(encoded.withColumn("ids_sha256", tokens.ids_digest(F.col("token_ids"))))
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind and all spans."""
    found = personal_data.with_personal_data(table(spark, data_dir, "documents").select("doc_id", "text"))
    spans, checked = F.col("personal_data"), ("email", "ip", "card", "phone")
    return found.select(
        "doc_id",
        *[count_of(spans, kind).alias(f"n_{kind}") for kind in checked],
        F.sha2(listed(spans, checked), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind and all spans."""
    found = secrets.with_secrets(table(spark, data_dir, "documents").select("doc_id", "text"))
    spans, checked = F.col("secrets"), ("assign", "access", "hex")
    return found.select(
        "doc_id",
        *[count_of(spans, kind).alias(f"n_{kind}") for kind in checked],
        F.sha2(listed(spans, checked), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document.  A quarter of them, chosen by id, is held out from learning."""
    docs = table(spark, data_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    profiles = language.fit_profiles(docs.where(~F.col("held_out")))
    guessed = docs.select("doc_id", "held_out", language.language_of(F.col("text"), profiles).alias("guess"))
    return guessed.select("doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document: words hit, and the items they come from."""
    found = contamination.find_contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        F.col("n_words").cast("long"),
        F.col("n_hit").cast("long"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        contamination.is_contaminated().alias("contaminated"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document and whether the learned quality rules keep it."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    judged = quality.judge(docs, table(spark, data_dir, "labels"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc.doc_id", *[F.col(c).cast("long") for c in counts], "base_failed", "kept")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document: the least doc_id of those that are linked with it."""
    classes = near_duplicates.near_duplicate_classes(table(spark, data_dir, "documents"))
    return classes.select("doc_id", "class_id")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document: how many, and each as name:start:end:percent covered."""
    found = licenses.with_licenses(table(spark, data_dir, "documents").select("doc_id", "text"))
    percent = lambda n: F.round(100 * n["coverage"]).cast("int").cast("string")
    notice = lambda n: F.concat_ws(":", n["license"], n["start"].cast("string"), n["end"].cast("string"), percent(n))
    return found.select(
        "doc_id",
        F.size("licenses").cast("long").alias("n_licenses"),
        F.array_join(F.transform("licenses", notice), ",").alias("licenses"),
    )


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages of every document: bytes removed, number of removed runs, and a digest of what is left."""
    kept = repeats.without_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def phrase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return phrases.collocations(table(spark, data_dir, "documents"))


def near_vector_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every vector, and whether it is the one to keep of its component."""
    return near_vectors.near_vector_classes(table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
