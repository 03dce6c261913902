"""Statistics of search terms: frequent ones and distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerscope.functions.cleaning import month_end, month_start
from sellerscope.operators import panel as P
from sellerscope.operators import sketches as S
from sellerscope.session import run_dir
from sellerscope.sources.sinks import write_table
from sellerscope.sources.tables import once_per_line, read_raw


def _sp_term_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_raw(spark, data_dir, "sp_search_terms").select(
        "file_id", "line_no", "report_date", F.col("customer_search_term").alias("term")
    )
    return once_per_line(rows.where(F.col("term").isNotNull()))


def heavy_hitter_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer search terms holding at least 1% of all kept report rows, with their row counts."""
    return S.heavy_hitters(_sp_term_rows(spark, data_dir), share=0.01)


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customer search terms and exact kept rows per report month."""
    rows = _sp_term_rows(spark, data_dir).withColumn("month", month_start("report_date"))
    return S.approx_distinct_by(rows, "month", "term")


def distinct_terms_by_range(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Estimated distinct funnel search terms in every range of months.

    One summary per month is written, and all ranges are answered from these.
    """
    rows = P.funnel_rows(read_raw(spark, data_dir, "search_funnel"), [], dedupe=False)  # copies change no distinct count
    months = S.distinct_sketches(rows.select(month_end("report_date").alias("month"), "term"), "month", "term")
    stored = write_table(months, f"{out_dir or run_dir(spark, 'distinct_terms_by_range')}/months")
    ranges = S.distinct_in_ranges(stored, "month")
    return ranges.select(F.col("first").alias("first_month"), F.col("last").alias("last_month"), F.col("estimate").alias("est_terms"))
