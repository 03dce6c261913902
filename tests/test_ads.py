"""Advertising jobs on small hand-built reports: ratios, scoping, baselines, flags and triage lists."""

from __future__ import annotations

from decimal import Decimal

import pytest
from sellerscope.plans import ads as AD
from tests.helpers import write_tables


def sp(line, campaign, term, rank=None, share=None, impressions=None, clicks=None, spend=None, orders=None,
       sales=None, file_id=10):
    return {"file_id": file_id, "line_no": line, "report_date": None, "campaign_name": campaign,
            "ad_group_name": "g", "targeting": term, "match_type": "EXACT", "customer_search_term": term,
            "impression_rank": rank, "impression_share": share, "impressions": impressions, "clicks": clicks,
            "spend": spend, "orders_7d": orders, "sales_7d": sales}


def bridge(line, campaign, asin):
    return {"file_id": 20, "line_no": line, "campaign_name": campaign, "ad_group_name": "g",
            "advertised_asin": asin, "advertised_sku": "s", "impressions": 0, "clicks": 0}


def business(line, asin, usp, file_id=30):
    return {"file_id": file_id, "line_no": line, "parent_asin": "P", "child_asin": asin, "title": "t",
            "sessions": 1, "page_views": 1, "unit_session_percentage": usp, "units_ordered": 1}


@pytest.fixture
def reports(tmp_path):
    return write_tables(
        str(tmp_path / "ads"),
        sp_search_terms=[
            sp(2, "C1", "mug", 1, "10%", 100, 10, "$5.00", 1, "$20.00"),
            sp(3, "C1", "mug", 3, "30%", 300, 30, "$15.00", 3, "$60.00"),
            sp(3, "C1", "mug", 3, "30%", 300, 30, "$15.00", 3, "$60.00"),  # the same line landed twice
            sp(4, "C1", "Mug", None, "<5%", 0, 0, "$1,234.50", None, "nan"),  # another term: case matters
            sp(5, "C2", "lamp", 2, "0.5", 50, 5, "$2.00", 0, "$0.00"),
            sp(6, "C3", "orphan", 1, "1%", 1, 1, "$1.00", 1, "$1.00"),  # campaign advertising no ASIN
            sp(7, "C1", None, 1, "1%", 1, 1, "$1.00", 1, "$1.00"),
        ],
        advertised_products=[bridge(2, "C1", "A1"), bridge(3, "C1", "A1"), bridge(4, "C1", "A2"),
                             bridge(5, "C2", "A1")],
        business_report=[business(3, "A1", "12.5"), business(2, "A1", "10%"), business(2, "A2", "n/a"),
                         business(1, "A1", "99%", file_id=31)],
        targeting_keywords=[
            {"file_id": 40, "line_no": 2, "campaign_name": "C1", "ad_group_name": "g", "targeting": "mug",
             "match_type": "EXACT", "state": "paused"},
            {"file_id": 40, "line_no": 3, "campaign_name": "C2", "ad_group_name": "g", "targeting": "mug",
             "match_type": "phrase", "state": "enabled"},
            {"file_id": 40, "line_no": 4, "campaign_name": "C2", "ad_group_name": "g", "targeting": "lamp",
             "match_type": "BROAD", "state": "enabled"},
        ],
        sb_search_terms=[
            {"file_id": 50, "line_no": 2, "report_date": None, "campaign_name": "B", "match_type": "PHRASE",
             "customer_search_term": "mug", "impression_share": "20%", "impressions": 10, "clicks": 2,
             "spend": "$1.00", "orders_14d": 1, "sales_14d": "$10.00", "orders_7d": 0, "sales_7d": "$0.00"},
            {"file_id": 50, "line_no": 3, "report_date": None, "campaign_name": "B", "match_type": "exact",
             "customer_search_term": "mug", "impression_share": "40%", "impressions": 30, "clicks": 2,
             "spend": "$3.00", "orders_14d": None, "sales_14d": None, "orders_7d": 1, "sales_7d": "$30.00"},
        ],
        top_search_terms=[
            {"file_id": 60, "line_no": 3, "search_frequency_rank": 1, "search_term": "mug",
             "click_share_1": 40.0, "click_share_2": 30.0, "click_share_3": 20.0,
             "conversion_share_1": 20.0, "conversion_share_2": 15.0, "conversion_share_3": 10.0},
            {"file_id": 60, "line_no": 2, "search_frequency_rank": 1, "search_term": "mug",
             "click_share_1": 20.0, "click_share_2": 15.0, "click_share_3": 10.0,
             "conversion_share_1": 40.0, "conversion_share_2": 30.0, "conversion_share_3": 20.0},
        ],
    )


def _by(df, *keys):
    return {tuple(getattr(r, k) for k in keys): r for r in df.collect()}


def test_ratio_example(spark, reports):
    got = _by(AD.ad_ratios(spark, reports), "asin", "term")
    mug = got[("A1", "mug")]
    assert (mug.share, mug.available, mug.ctr, mug.acos, mug.acr) == pytest.approx((20, 2000, 2, 25, 10))
    assert ("A1", "orphan") not in got and ("A1", None) not in got


def test_shared_campaign_counts_for_each_asin(spark, reports):
    got = _by(AD.term_rollup(spark, reports), "asin", "term")
    assert got[("A1", "mug")].clicks == 40 and got[("A2", "mug")].clicks == 40
    assert got[("A1", "mug")].spend == Decimal("20.00")
    empty = got[("A1", "Mug")]
    assert (empty.rank, empty.share, empty.spend, empty.orders, empty.sales) == (None, None, Decimal("0.00"), 0,
                                                                                  Decimal("0.00"))
    rows = AD.scope_to_asin(spark, reports).collect()
    assert len(rows) == 2 * 3 + 1  # C1 lines for A1 and A2, the C2 line for A1


def test_fraction_shares_are_rescaled_per_asin(spark, reports):
    got = _by(AD.normalize_share(spark, reports), "asin", "term")
    assert got[("A1", "lamp")].share_pct == pytest.approx(0.5)  # A1 also has 20%: percent already
    assert got[("A2", "mug")].share_pct == pytest.approx(20)


def test_baseline_is_first_business_row(spark, reports):
    got = {r.asin: r.baseline for r in AD.attach_baseline(spark, reports).collect()}
    assert got == {"A1": 10.0, "A2": None}


def test_targeting_flags_compare_exactly(spark, reports):
    sp_flags = _by(AD.sp_targeting_flags(spark, reports), "asin", "term")
    assert (sp_flags[("A1", "mug")].sp_exact, sp_flags[("A1", "mug")].sp_phrase) == ("Targeted", "Not Targeted")
    assert sp_flags[("A1", "lamp")].sp_broad == "Targeted"
    assert ("A2", "lamp") not in sp_flags
    assert sp_flags[("A1", "Mug")].sp_exact == "Not Targeted"
    sb_flags = _by(AD.sb_targeting_flags(spark, reports), "term")
    assert (sb_flags[("mug",)].sb_exact, sb_flags[("mug",)].sb_phrase) == ("Not Targeted", "Targeted")
    coverage = _by(AD.match_coverage(spark, reports), "asin", "term")
    assert coverage[("A1", "mug")].targeted == "SP Exact, SB Phrase"
    assert coverage[("A1", "Mug")].targeted == ""


def test_first_top_terms_row_and_competition(spark, reports):
    got = _by(AD.competitive_intensity(spark, reports), "term")[("mug",)]
    assert (got.click_top3, got.click_remaining, got.click_intensity) == pytest.approx((45, 55, 5.5))
    assert (got.conv_top3, got.conv_remaining, got.conv_intensity) == pytest.approx((90, 10, 0.5))
    structure = _by(AD.market_structure(spark, reports), "term")[("mug",)]
    assert (structure.click_structure, structure.conv_structure) == ("fragmented", "concentrated")


def test_brand_report_resolves_attribution(spark, reports, out_dir):
    got = _by(AD.brand_term_report(spark, reports, out_dir), "term")[("mug",)]
    assert (got.orders, got.impressions, got.share) == (2, 40, pytest.approx(30))
    assert got.acos == pytest.approx(100 * 4 / 40)


def test_scorecard_keeps_three_orders_and_writes_csv(spark, reports, out_dir):
    card = AD.impression_share_scorecard(spark, reports, out_dir).collect()
    assert {(r.asin, r.term, r.orders) for r in card} == {("A1", "mug", 4), ("A2", "mug", 4)}
    exported = spark.read.option("header", True).csv(f"{out_dir}/csv")
    assert exported.count() == 2 and "asin" in exported.columns


def test_low_order_lists(spark, reports):
    low = _by(AD.volume_tier(spark, reports), "asin", "term")
    assert set(low) == {("A1", "Mug"), ("A2", "Mug"), ("A1", "lamp")}
    assert all(r.avg_volume == 0.0 and r.tier == "low" for r in low.values())
    review = AD.low_volume_review(spark, reports).where("asin = 'A1'").orderBy("position").collect()
    assert [(r.position, r.term) for r in review] == [(1, "Mug"), (2, "lamp")]
    assert AD.high_volume_opportunities(spark, reports).count() == 0


def test_share_unit_can_be_stated(spark, reports):
    from sellerscope.operators import ads as A
    rolled = AD.term_rollup(spark, reports)
    fraction = {(r.asin, r.term): r.share_pct for r in A.normalize_share(rolled, ["asin"], "fraction").collect()}
    percent = {(r.asin, r.term): r.share_pct for r in A.normalize_share(rolled, ["asin"], "percent").collect()}
    assert fraction[("A1", "lamp")] == pytest.approx(50.0)
    assert percent[("A1", "lamp")] == pytest.approx(0.5)
    with pytest.raises(ValueError):
        A.normalize_share(rolled, ["asin"], "basis points")
