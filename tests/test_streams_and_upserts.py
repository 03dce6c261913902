"""Streaming rollups and batch upserts: equal to a batch recomputation, and safe to rerun or resume."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F
from sellerscope.plans import funnel as FN
from sellerscope.streaming import rollups as SR


def _rows(df, keys):
    return sorted(tuple(r) for r in df.select(*keys).collect())


def test_stream_rollup_restart_does_not_double_count(spark, small_dir, tmp_path):
    out = str(tmp_path / "stream")
    first = SR.funnel_rollup_stream(spark, small_dir, out)
    cols = ["term", "period", "query_volume", "purchase_count", "rows"]
    before = _rows(first, cols)
    # A second run on the same checkpoint finds no new files and leaves the totals as they were.
    again = SR.funnel_rollup_stream(spark, small_dir, out)
    assert _rows(again, cols) == before
    batch = FN.rollup_weekly(spark, small_dir)
    assert {(r[0], r[1], r[2]) for r in before} == set(_rows(batch, ["term", "period", "query_volume"]))


def test_ad_stream_over_a_growing_folder(spark, data_root, tmp_path):
    # The landing folder receives the same table file twice, as a redelivery: lines count once.
    landing = tmp_path / "landing"
    (landing / "sp_search_terms.parquet").mkdir(parents=True)
    src = f"{data_root}/sf0.001/sp_search_terms.parquet"
    shutil.copy(src, landing / "sp_search_terms.parquet" / "part-0.parquet")
    out = str(tmp_path / "out")
    first = SR.ad_term_rollup_stream(spark, str(landing), out)
    total = first.agg(F.sum("rows")).first()[0]
    shutil.copy(src, landing / "sp_search_terms.parquet" / "part-1.parquet")
    second = SR.ad_term_rollup_stream(spark, str(landing), out)
    assert second.agg(F.sum("rows")).first()[0] == total
    assert _rows(first, first.columns) == _rows(second, second.columns)


TREND_COLUMNS = ["term", "metric", "n", "slope", "r2", "first", "last", "change_pct", "cv"]


def assert_same_trends(found, expected):
    found, expected = ({(r.term, r.metric): tuple(r[2:]) for r in df.select(*TREND_COLUMNS).collect()} for df in (found, expected))
    assert found.keys() == expected.keys() and found
    assert all(abs(a - b) <= 2e-9 + 1e-9 * abs(b) for key in expected for a, b in zip(found[key], expected[key]))
