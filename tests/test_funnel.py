"""Funnel panels and per-term trend statistics on small hand-built report rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from sellerscope.plans import funnel as FN
from tests.helpers import write_tables


def _funnel(rows):
    """Funnel rows from (term, date text, volume) plus optional measures; line numbers in order."""
    out = []
    for i, r in enumerate(rows):
        term, date, volume, *rest = r
        extra = rest[0] if rest else {}
        out.append({"file_id": 1, "line_no": i + 2, "search_query": term, "report_date": date,
                    "query_volume": volume, **extra})
    return out


@pytest.fixture
def panel_case(tmp_path):
    rows = _funnel([
        ("a", "2025-01-06", 100), ("a", "2025-01-12", 50), ("a", "2025-03-03", 80), ("b", "2025-01-13", 7),
        (None, "2025-01-13", 999), ("c", "2025-02-30", 5), ("c", "junk", 5),
    ])
    rows.append(dict(rows[0]))  # the same line landed twice
    return write_tables(str(tmp_path / "t"), search_funnel=rows)


def test_monthly_panel_fills_observed_months(spark, panel_case):
    got = {(r.term, r.period): r.query_volume for r in FN.term_panel(spark, panel_case).collect()}
    assert got == {
        ("a", dt.date(2025, 1, 31)): 150, ("a", dt.date(2025, 3, 31)): 80,
        ("b", dt.date(2025, 1, 31)): 7, ("b", dt.date(2025, 3, 31)): 0,
    }


def test_weekly_panel_uses_mondays(spark, panel_case, out_dir):
    got = {(r.term, r.period): r.query_volume for r in FN.funnel_panel_weekly(spark, panel_case, out_dir).collect()}
    mondays = [dt.date(2025, 1, 6), dt.date(2025, 1, 13), dt.date(2025, 3, 3)]
    assert [got[("a", m)] for m in mondays] == [150, 0, 80]
    assert [got[("b", m)] for m in mondays] == [0, 7, 0]


def test_calendar_panel_includes_empty_months(spark, panel_case):
    periods = sorted({r.period for r in FN.funnel_panel_calendar(spark, panel_case).collect()})
    assert periods == [dt.date(2025, 1, 31), dt.date(2025, 2, 28), dt.date(2025, 3, 31)]


def test_panel_summary_and_empty_input(spark, panel_case, tmp_path):
    s = FN.panel_summary(spark, panel_case).first()
    assert (s.panel_rows, s.terms, s.periods, s.single_period) == (4, 2, 2, False)
    empty = write_tables(str(tmp_path / "empty"))
    e = FN.panel_summary(spark, empty).first()
    assert (e.panel_rows, e.terms, e.first_period, e.periods, e.single_period) == (0, 0, None, 0, False)


def test_panel_keeps_sums_and_grid_size(spark, data_root):
    d = f"{data_root}/sf0.001"
    rolled = FN.rollup_monthly(spark, d)
    panel = FN.term_panel(spark, d)
    terms, periods = rolled.select("term").distinct().count(), rolled.select("period").distinct().count()
    assert panel.count() == terms * periods
    raw = {r.period: r.v for r in rolled.groupBy("period").agg({"query_volume": "sum"}).withColumnRenamed(
        "sum(query_volume)", "v").collect()}
    filled = {r.period: r.v for r in panel.groupBy("period").agg({"query_volume": "sum"}).withColumnRenamed(
        "sum(query_volume)", "v").collect()}
    assert raw == filled


def _series(tmp_path, series: dict[str, list[int]], **measures):
    """One row per month of 2025 per term with the given volumes and optional other measure series."""
    rows = []
    for term, volumes in series.items():
        for m, v in enumerate(volumes, start=1):
            extra = {k: vals[term][m - 1] for k, vals in measures.items() if term in vals}
            rows.append((term, f"2025-{m:02d}-15", v, extra))
    return write_tables(str(tmp_path / "s"), search_funnel=_funnel(rows))


def test_trend_cases(spark, tmp_path):
    d = _series(tmp_path, {
        "up": [100, 110, 120], "down": [120, 110, 100], "flat": [50, 50, 50], "fluct": [10, 100, 10],
        "slow": [1000, 1001, 1002], "gap": [100, 0, 120], "short": [0, 100, 0],
    })
    trends = {r.term: r for r in FN.linear_trend(spark, d).where("metric = 'query_volume'").collect()}
    directions = {r.term: r.direction for r in FN.trend_direction(spark, d).where("metric = 'query_volume'").collect()}
    assert "short" not in trends
    assert trends["up"].slope == pytest.approx(10) and trends["up"].change_pct == pytest.approx(20)
    assert trends["down"].change_pct == pytest.approx(-16.6667, abs=1e-3)
    assert trends["gap"].n == 2 and trends["gap"].slope == pytest.approx(20)
    assert trends["flat"].r2 == 0.0
    assert directions == {"up": "up", "down": "down", "flat": "flat", "fluct": "fluctuating", "slow": "up",
                          "gap": "up"}
    cv = {r.term: r.cv for r in FN.volatility(spark, d).where("metric = 'query_volume'").collect()}
    assert cv["fluct"] == pytest.approx(1.2990, abs=1e-4)


def test_correlations_need_three_points_and_never_fail(spark, tmp_path):
    d = _series(tmp_path, {"flat": [50, 50, 50], "two": [1, 0, 2]})
    corr = {(r.term, r.pair): r.r for r in FN.funnel_correlations(spark, d).collect()}
    assert set(corr) == {("flat", p) for p in ["volume_impression", "impression_click", "click_purchase",
                                                 "volume_purchases"]}
    assert all(v is None for v in corr.values())


def test_p_values_match_the_t_distribution(spark, tmp_path):
    # With n = 3 the slope test has one degree of freedom: p = 1 - 2/pi * atan(|t|).
    volumes = [100, 130, 125]
    d = _series(tmp_path, {"a": volumes, "b": [5, 5], "c": [5, 9]})
    p = {(r.term, r.metric): (r.n, r.p_value) for r in FN.trend_p_values(spark, d).collect()}
    x = [0, 1, 2]
    mx, my = sum(x) / 3, sum(volumes) / 3
    sxy = sum((a - mx) * (b - my) for a, b in zip(x, volumes))
    sxx = sum((a - mx) ** 2 for a in x)
    syy = sum((b - my) ** 2 for b in volumes)
    r2 = sxy * sxy / (sxx * syy)
    t = math.sqrt(r2 / (1 - r2))
    assert p[("a", "query_volume")][1] == pytest.approx(1 - 2 / math.pi * math.atan(t), rel=1e-9)
    assert p[("b", "query_volume")] == (2, 1.0)
    assert p[("c", "query_volume")] == (2, 0.0)


def test_endpoint_trends_and_labels(spark, tmp_path):
    d = _series(tmp_path, {"new": [0, 100, 120], "gone": [100, 120, 0], "step": [100, 105, 105]})
    labels = {r.term: r.vol_trend for r in FN.trend_labels(spark, d).collect()}
    assert labels == {"new": "→ 0.0%", "gone": "↓ -100.0%", "step": "↑ 5.0%"}
    notes = {r.term: r.note for r in FN.term_notes(spark, d).collect()}
    assert notes["gone"].startswith("↓ -100.0% | ")


def test_weighted_score_and_top_terms(spark, tmp_path):
    rows = [("a", "2024-12-10", 20000, {"query_score": 10.0}), ("a", "2025-01-10", 20000, {"query_score": 1.0}),
            ("a", "2025-02-10", 20000, {"query_score": 0.0}), ("z", "2025-01-10", 90000, {"query_score": 0.0})]
    d = write_tables(str(tmp_path / "w"), search_funnel=_funnel(rows))
    scores = {r.term: r.weighted_score for r in FN.weighted_score(spark, d).collect()}
    assert scores["a"] == pytest.approx(121 / 13)
    assert scores["z"] is None
    top = [(r.rank, r.term) for r in FN.top_terms_by_score(spark, d).orderBy("rank").collect()]
    assert top == [(1, "a"), (2, "z")]
    with pytest.raises(ValueError):
        FN.top_terms_by_score(spark, d, k=21)


def test_deltas_and_briefs_are_ordered(spark, tmp_path):
    d = _series(tmp_path, {"a": [10, 0, 30]}, purchase_count={"a": [1, 5, 4]})
    deltas = [(r.label, r.previous, r.current) for r in FN.purchase_deltas(spark, d).collect()]
    assert deltas == [("2025-01-31 → 2025-03-31", 1, 4)]
    metric = sorted((r.label, r.vol_change) for r in FN.metric_deltas(spark, d).collect())
    assert metric == [("2025-01 → 2025-02", -10), ("2025-02 → 2025-03", 30)]
    brief = FN.term_briefs(spark, d).first().brief
    assert brief.index("2025-01:") < brief.index("2025-02:") < brief.index("2025-03:")


def test_rollup_can_average_rates(spark, tmp_path):
    from sellerscope.operators import panel as P
    rows = [("a", "2025-01-04", 10, {"impression_share": 40.0}), ("a", "2025-01-11", 20, {"impression_share": 60.0})]
    d = write_tables(str(tmp_path / "r"), search_funnel=_funnel(rows))
    kept = P.funnel_rows(spark.read.parquet(f"{d}/search_funnel.parquet"))
    summed = P.rollup(kept, "month").first()
    averaged = P.rollup(kept, "month", rate_agg="mean").first()
    assert (summed.query_volume, summed.impression_share) == (30, 100.0)
    assert (averaged.query_volume, averaged.impression_share) == (30, 50.0)
    with pytest.raises(ValueError):
        P.rollup(kept, "quarter")


def test_months_with_equal_sums_are_constant(spark, tmp_path):
    """Weekly shares that add up to the same in every month, in another order each month, make no trend."""
    shares = [0.1, 0.2, 0.3, 0.7]
    rows = [
        {"file_id": 1, "line_no": 100 * m + w, "report_date": f"2025-0{m}-0{w + 1}", "search_query": "t", "query_volume": m,
         "impression_share": shares[(w + m) % 4], "click_share": shares[(w * 3 + m) % 4], "purchase_share": 1.0}
        for m in range(1, 7) for w in range(4)
    ]
    d = write_tables(str(tmp_path / "equal"), search_funnel=rows)
    assert FN.correlation_strength(spark, d).count() == 0
    assert {r.r2 for r in FN.linear_trend(spark, d).where("metric = 'impression_share'").collect()} == {0.0}


def test_insight_feed_of_terms_with_two_and_three_active_months(spark, tmp_path):
    d = _series(
        tmp_path, {"three": [100, 110, 120], "two": [100, 0, 110]},
        impression_share={"three": [10.0, 11.0, 12.0]}, click_share={"three": [5.0, 5.0, 5.0]},
        purchase_count={"three": [3, 2, 2]},
    )
    feed = {}
    for r in FN.term_trend_insights(spark, d).orderBy("term", "seq").collect():
        feed.setdefault(r.term, []).append((r.seq, r.code, r.value, r.active_periods))
    assert feed["two"] == [(1, "trend_query_volume", "up", 2)]
    assert feed["three"] == [
        (1, "trend_query_volume", "up", 3),
        (2, "trend_impression_share", "up", 3),
        (5, "funnel_scenario", "Low CTR Alert", 3),
        (8, "correlation_volume_purchases", "weak", 3),
        (11, "trend_purchase_count", "down", 3),
    ]
    metric = FN.metric_insights(spark, d).where("term = 'three'").orderBy("seq").collect()
    assert [(r.seq, r.metric, r.direction) for r in metric] == [
        (1, "query_volume", "up"), (2, "impression_share", "up"), (11, "purchase_count", "down")]
    assert [r.change_pct for r in metric] == pytest.approx([20, 20, -100 / 3])


def test_weekly_analysis_ranks_terms_and_keeps_those_without_history(spark, tmp_path):
    weeks = ["2025-03-01", "2025-03-08", "2025-03-15"]
    volumes = {"best": [20000, 22000, 24000], "second": [30000, 30000, 30000], "unranked": [50000, 0, 50000], "small": [0, 5, 0]}
    scores = {"best": 1.0, "second": 2.0, "unranked": 0.0, "small": 1.0}
    rows = [(t, w, v, {"query_score": scores[t]}) for t, vs in volumes.items() for w, v in zip(weeks, vs)]
    got = {r.term: r for r in FN.weekly_term_analysis(spark, write_tables(str(tmp_path / "w"), search_funnel=_funnel(rows))).collect()}
    assert {t: r.position for t, r in got.items()} == {"best": 1, "second": 2, "unranked": 3, "small": None}
    assert {t: r.active_weeks for t, r in got.items()} == {"best": 3, "second": 3, "unranked": 2, "small": 1}
    assert {t: r.vol_direction for t, r in got.items()} == {"best": "up", "second": "flat", "unranked": "flat", "small": None}
    assert got["best"].vol_change_pct == pytest.approx(20)
    assert got["best"].market == "Market Growth Opportunity"
    assert got["unranked"].market is None and got["unranked"].weighted_score is None
