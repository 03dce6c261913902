"""Refreshes that build on each other: new files only are read, and the outputs equal those of one run over everything."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from sellerscope.operators import ads as A
from sellerscope.plans import ads as AD
from sellerscope.plans import funnel as FN
from sellerscope.plans import reviews as RV
from sellerscope.plans.refresh import report_refresh, shared_tables
from sellerscope.sources.sinks import write_table
from tests.helpers import LANDING_TABLES


def landing(source: str, folder: str, listed, lines) -> str:
    """A landing folder with the files whose ids ``listed`` accepts, and the lines of those that ``lines`` accepts."""
    os.makedirs(folder)
    for name in LANDING_TABLES:
        table = pq.read_table(f"{source}/{name}.parquet")
        keep = listed if name == "report_files" else lines
        pq.write_table(table.filter(keep(table["file_id"])), f"{folder}/{name}.parquet")
    return folder


def test_partitioned_table_without_rows_reads_back(spark, tmp_path):
    empty = spark.range(3).selectExpr("id", "date'2025-01-31' as period").where("id > 5")
    table = write_table(empty, str(tmp_path / "empty"), ["period"])
    assert table.dtypes == [("id", "bigint"), ("period", "date")] and table.count() == 0


def test_reports_share_one_rollup_and_equal_single_runs(spark, small_dir, tmp_path, monkeypatch):
    single = {job: job(spark, small_dir).collect() for job in (RV.low_order_triage, RV.product_keyword_report)}
    rollups, term_rollup = [], A.term_rollup
    monkeypatch.setattr(A, "term_rollup", lambda *given: rollups.append(1) or term_rollup(*given))
    rolled, endpoints = FN.rollup_monthly(spark, small_dir), FN.endpoint_trends(spark, small_dir)
    shared = shared_tables(spark, small_dir, rolled, endpoints, str(tmp_path))

    def rounded(rows):
        return sorted(str([round(v, 6) if isinstance(v, float) else v for v in row]) for row in rows)

    for job, rows in single.items():
        assert rounded(job(spark, shared).collect()) == rounded(rows)
    assert len(rollups) == 1
