"""File routing, typed ingest and report files."""

from __future__ import annotations

import datetime as dt

import pytest

from sellerscope.operators.panel import term_series
from sellerscope.plans import ads as AD
from sellerscope.plans import funnel as FN
from sellerscope.plans.refresh import report_refresh
from sellerscope.sources.sinks import write_report_csv

UTC = dt.timezone.utc


def test_report_csv_round_trip_keeps_commas_and_quotes(spark, tmp_path):
    # Made-up rows with a comma, doubled quotes and non-ASCII text in the key column.
    rows = [("A1", 'mug, "large"', 1.5), ("A1", "café", None), ("A2", "plain", 2.0)]
    df = spark.createDataFrame(rows, "asin string, term string, v double")
    path = write_report_csv(df, str(tmp_path / "csv"), ["asin"])
    back = spark.read.option("header", True).option("escape", '"').schema("term string, v double, asin string").csv(path)
    assert sorted((r.asin, r.term, r.v) for r in back.collect()) == sorted(rows, key=lambda r: (r[0], r[1]))


def test_all_terms_report_has_every_pair(spark, small_dir):
    report = AD.all_terms_report(spark, small_dir)
    assert report.count() == AD.term_rollup(spark, small_dir).count()
    assert {"sp_exact", "sb_broad", "click_top3", "vol_trend", "points"} <= set(report.columns)


def test_term_series_selects_exact_terms(spark, small_dir):
    panel = FN.term_panel(spark, small_dir)
    term = panel.select("term").orderBy("term").first().term
    rows = term_series(panel, [term]).collect()
    assert rows and all(r.term == term for r in rows)
    assert [r.period for r in rows] == sorted(r.period for r in rows)
