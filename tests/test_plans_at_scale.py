"""Plans read only what they need, order large groups in parts and write few files per partition value."""

from __future__ import annotations

import glob
import re

import pytest
from pyspark.sql import functions as F
from sellerscope.plans import ads as AD
from sellerscope.plans import funnel as FN
from sellerscope.plans import reviews as RV
from sellerscope.sources.sinks import write_report, write_table

LINE = {"file_id", "line_no"}


@pytest.mark.parametrize("job, column, wanted", [
    (AD.split_by_orders, "customer_search_term", LINE | {"campaign_name", "customer_search_term", "orders_7d"}),
    (AD.scope_to_asin, "customer_search_term", LINE | {"campaign_name", "customer_search_term"}),
    (FN.time_index, "query_volume", LINE | {"report_date", "search_query", "query_volume"}),
])
def test_scans_read_only_needed_columns(spark, small_dir, job, column, wanted):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    scans = [set(re.findall(r"(\w+)#", s)) for s in re.findall(r"FileScan parquet \[([^]]*)\]", plan)]
    assert wanted in [s for s in scans if column in s]


def test_partitioned_tables_have_one_file_per_small_value(spark, out_dir):
    rows = spark.range(0, 4000, 1, 8).select((F.col("id") % 5).alias("part"), "id")
    assert write_table(rows, f"{out_dir}/t", ["part"]).count() == 4000
    assert len(glob.glob(f"{out_dir}/t/part=*/*.parquet")) == 5


def keys_dealt_by(df) -> list[str]:
    """The columns of every hash shuffle of the plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"hashpartitioning\((.*?), \d+\)", plan)]


def test_rows_multiplied_by_the_products_of_a_campaign_are_not_shuffled(spark, small_dir):
    dealt = keys_dealt_by(AD.term_rollup(spark, small_dir))
    assert "campaign_name, term" in dealt and "term" in dealt
    assert not [keys for keys in dealt if keys.startswith("asin, term")]


def test_report_is_exported_without_dealing_its_rows_again(spark, out_dir):
    rows = spark.range(0, 4000, 1, 8).select((F.col("id") % 5).cast("string").alias("asin"), "id")
    assert write_report(rows, f"{out_dir}/report", ["asin"]).count() == 4000
    assert spark.read.option("header", True).csv(f"{out_dir}/report/csv").count() == 4000
    assert len(glob.glob(f"{out_dir}/report/csv/asin=*/*.csv")) <= 10


def test_keyword_columns_need_no_join_of_finished_terms(spark, small_dir):
    dealt = keys_dealt_by(RV.keyword_terms(spark, small_dir))
    assert "term" in dealt and not [keys for keys in dealt if keys.startswith("asin, term")]


def test_weekly_review_deals_its_rows_by_term_only(spark, small_dir):
    dealt = keys_dealt_by(RV.weekly_ad_review(spark, small_dir))
    assert "term" in dealt and not [keys for keys in dealt if keys.startswith("asin, term") or keys == "term, week"]
