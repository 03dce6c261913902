"""Lookups of single search terms in a stored panel."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sellerscope.plans import funnel as FN
from sellerscope.plans import series as SE
from sellerscope.sources.tables import read_raw


def test_series_are_rows_of_the_panel(spark, data_root):
    d = f"{data_root}/sf0.01"
    terms = ["lumora blender", "Lumora blender", "kettle", "kettle", "no such term", "lamp"]
    panel = FN.term_panel(spark, d).where(F.col("term").isin(terms))
    found = SE.term_series(spark, d, terms)
    assert found.columns == panel.columns
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, panel.collect())) != []
    assert SE.term_series(spark, d, []).count() == 0


def test_a_lookup_can_skip_most_files(spark, data_root, tmp_path):
    path = str(tmp_path / "panel")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several files, as a large panel has
    try:
        SE.store_series(read_raw(spark, f"{data_root}/sf0.01", "search_funnel"), path)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = [pq.ParquetFile(file).metadata for file in glob.glob(f"{path}/rollup/*.parquet")]
    groups = [file.row_group(k).column(0).statistics for file in files for k in range(file.num_row_groups)]
    holding = [s for s in groups if s.min <= "kettle" <= s.max]
    assert len(groups) >= 6 and len(holding) <= 2
    plan = SE.look_up(spark, path, ["kettle"])._jdf.queryExecution().toString()
    assert "PushedFilters: [EqualTo(term,kettle)" in plan or "PushedFilters: [IsNotNull(term), EqualTo(term,kettle)" in plan or "In(term, [kettle])" in plan
