"""Approximate term statistics checked against exact counts computed by brute force."""

from __future__ import annotations

import collections
import math

import duckdb

from sellerscope.functions.cleaning import month_end
from sellerscope.plans import funnel as FN
from sellerscope.plans import sketches as SK
from tests.helpers import write_tables


def test_heavy_hitters_against_exact_counts(spark, tmp_path):
    # A skewed term list: one term holds a third of the rows, a long tail holds the rest.
    terms = ["hot"] * 3000 + [f"t{i % 50}" for i in range(3000)] + [f"rare{i}" for i in range(3000)]
    rows = [{"file_id": 1, "line_no": i, "campaign_name": "C", "ad_group_name": "g", "targeting": "x",
             "match_type": "EXACT", "customer_search_term": t} for i, t in enumerate(terms)]
    rows += rows[:500]  # lines landed twice count once
    d = write_tables(str(tmp_path / "hh"), sp_search_terms=rows)
    got = {r.term: r.est_rows for r in SK.heavy_hitter_terms(spark, d).collect()}
    exact = collections.Counter(terms)
    n = len(terms)
    for term, count in exact.items():
        if count >= 0.01 * n:
            assert term in got
    for term, est in got.items():
        assert exact[term] >= 0.009 * n
        assert abs(est - exact[term]) <= 0.001 * n


def test_heavy_hitters_on_report_rows(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = {r.term: r.est_rows for r in SK.heavy_hitter_terms(spark, d).collect()}
    exact = duckdb.sql(
        f"SELECT customer_search_term AS term, count(*) AS c FROM (SELECT DISTINCT ON (file_id, line_no) * "
        f"FROM '{d}/sp_search_terms.parquet') WHERE customer_search_term IS NOT NULL GROUP BY 1"
    ).fetchall()
    n = sum(c for _, c in exact)
    counts = dict(exact)
    assert {t for t, c in exact if c >= 0.01 * n} <= set(got)
    assert all(counts[t] >= 0.009 * n and abs(e - counts[t]) <= 0.001 * n for t, e in got.items())


def test_distinct_terms_within_five_percent(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = {r.month: (r.est_terms, r.rows) for r in SK.approx_distinct_terms(spark, d).collect()}
    exact = duckdb.sql(
        f"SELECT date_trunc('month', report_date)::DATE AS m, count(DISTINCT customer_search_term), count(*) "
        f"FROM (SELECT DISTINCT ON (file_id, line_no) * FROM '{d}/sp_search_terms.parquet') "
        f"WHERE customer_search_term IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for month, distinct, rows in exact:
        est, n = got[month]
        assert n == rows
        assert abs(est - distinct) <= 0.05 * distinct


def test_volume_quantiles_rank_condition(spark, data_root):
    d = f"{data_root}/sf0.01"
    rolled = FN.rollup_monthly(spark, d).select("period", "query_volume").collect()
    by_period = collections.defaultdict(list)
    for r in rolled:
        by_period[r.period].append(r.query_volume)
    for r in FN.approx_volume_quantiles(spark, d).collect():
        values = sorted(by_period[r.period])
        assert r.terms == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(values) + 1e-9


def test_distinct_terms_of_every_range_within_five_percent(spark, data_root):
    d = f"{data_root}/sf0.01"
    rows = FN.funnel_rows(spark, d, []).select("term", month_end("report_date").alias("month")).distinct().collect()
    months = sorted({r.month for r in rows})
    got = {(r.first_month, r.last_month): r.est_terms for r in SK.distinct_terms_by_range(spark, d).collect()}
    assert len(got) == len(months) * (len(months) + 1) // 2
    for (first, last), estimate in got.items():
        exact = len({r.term for r in rows if first <= r.month <= last})
        assert abs(estimate - exact) <= 0.05 * exact
