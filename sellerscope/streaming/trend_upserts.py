"""Fitted trends of every search term, kept current as new funnel files arrive.

The target has one row per term: its sums of every month, and the trends fitted to them.  A batch reads its own files only.  It
adds their sums to those stored for the terms it touches, late rows included, and fits these terms again; all other rows
stay as they are.  Terms are dealt into buckets, and a batch rewrites the buckets of its terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerscope.operators import panel as P
from sellerscope.operators import trends as T
from sellerscope.session import run_dir
from sellerscope.sources.tables import read_raw
from sellerscope.streaming.upserts import BATCH_BYTES, UpsertTarget, apply_batches

#: Parts of the target.  More of them make the part that one term touches smaller.
BUCKETS = 32
FIT = ["n", "slope", "r2", "first", "last", "change_pct", "cv"]
ROUNDED = ("slope", "r2", "cv")


def monthly_sums(rows: DataFrame) -> DataFrame:
    """(bucket, term, period and the trend metrics) of a batch's funnel rows."""
    sums = P.rollup(rows, "month", T.TREND_METRICS)
    return sums.select(F.pmod(F.xxhash64("term"), F.lit(BUCKETS)).cast("string").alias("bucket"), "*")


def fitted(months: DataFrame) -> DataFrame:
    """(bucket, term, months, trends) from the monthly sums of whole terms."""
    trends = T.term_trends(T.term_fits(months))
    fit = [F.round(name, 9).alias(name) if name in ROUNDED else F.col(name) for name in FIT]
    trends = trends.groupBy("term").agg(F.collect_list(F.struct("metric", *fit)).alias("trends"))
    history = months.groupBy("bucket", "term").agg(F.collect_list(F.struct("period", *T.TREND_METRICS)).alias("months"))
    return history.join(trends, "term", "left").select("bucket", "term", "months", "trends")


def merge_terms(previous: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """The stored terms with a batch's monthly sums added; only terms of the batch are fitted again."""
    if previous is None:
        return fitted(incoming)
    touched = incoming.select("term").distinct()
    known = previous.join(touched, "term", "left_semi").select("bucket", "term", F.inline("months"))
    types = dict(P.MEASURES)
    added = {m: F.sum(m) if types[m] == "bigint" else F.round(F.sum(m), 9) for m in T.TREND_METRICS}
    months = known.unionByName(incoming).groupBy("bucket", "term", "period").agg(*[total.alias(m) for m, total in added.items()])
    return previous.join(touched, "term", "left_anti").select("bucket", "term", "months", "trends").unionByName(fitted(months))


def trend_upsert(
    spark: SparkSession, data_dir: str, target_dir: str | None = None, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """The fitted trend of every (term, metric) after merging all files that are not applied yet.

    Applied files are recorded, so a rerun changes nothing and a stopped run goes on after its last committed batch.
    """
    target = UpsertTarget(spark, target_dir or run_dir(spark, "trend_upsert"), "bucket")
    rows = P.funnel_rows(read_raw(spark, data_dir, "search_funnel"), T.TREND_METRICS)
    current = apply_batches(
        spark, data_dir, "search_funnel", rows, target, monthly_sums, merge_terms, batch_bytes)
    if current is None:
        current = fitted(monthly_sums(rows.limit(0)))
    return current.select("term", F.inline("trends")).select("term", "metric", *FIT)
