"""One run that refreshes every output: file catalogue, typed tables, the monthly panel, trend and ranking
tables and the advertising reports.

Runs over the same folder build on each other.  A run reads the lines of new files only and stores them; it adds their sums to
the stored monthly rollup, in the months they touch, and computes the trend and ranking tables from that rollup.  The
advertising reports are computed from all stored lines, since one new file can change the shares and baseline of a whole
product; what several of them start from is computed once (see ``shared_tables``).  Each run writes its outputs to a new folder, so the last complete ones stay readable meanwhile.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerscope.operators import panel as P
from sellerscope.operators import trends as T
from sellerscope.plans import ads as AD
from sellerscope.plans import funnel as FN
from sellerscope.plans import reviews as RV
from sellerscope.session import run_dir
from sellerscope.sources import ingest as IN
from sellerscope.sources.sinks import write_table
from sellerscope.sources.tables import Prepared
from sellerscope.streaming.arrivals import every_arrival, store_new_files
from sellerscope.streaming.upserts import funnel_rollup_upsert

# Reports that write their own table and header CSV files.
EXPORTED = {
    "product_term_report": AD.product_term_report,
    "brand_term_report": AD.brand_term_report,
    "impression_share_scorecard": AD.impression_share_scorecard,
    "low_order_report": AD.low_order_report,
    "full_scorecard": RV.full_scorecard,
    "product_keyword_report": RV.product_keyword_report,
}
# Reports that are written as a table here.
TABLES = {
    "asin_portfolio_summary": AD.asin_portfolio_summary,
    "brand_competition_report": AD.brand_competition_report,
    "action_lists": AD.action_lists,
    "all_terms_report": AD.all_terms_report,
    "low_order_triage": RV.low_order_triage,
    "demand_ads_monthly": RV.demand_ads_monthly,
    "keyword_bid_review": RV.keyword_bid_review,
    "weekly_term_analysis": FN.weekly_term_analysis,
}


def typed_tables(spark: SparkSession, arrived: str, root: str) -> dict[str, tuple[str, DataFrame]]:
    """The typed tables of newly stored files: the funnel lines and one row per advertising report."""
    bundle = IN.ad_bundle_ingest(spark, arrived, f"{root}/ads")
    sqp = IN.ingest_sqp(spark, arrived, f"{root}/sqp")
    return {"ad_bundle_ingest": (f"{root}/ads", bundle), "sqp_ingest": (sqp.path, sqp.table)}


def funnel_tables(rolled: DataFrame, root: str) -> dict[str, DataFrame]:
    """The panel and every trend and ranking table, from the monthly rollup."""
    panel = write_table(P.fill_observed_periods(rolled), f"{root}/funnel_panel_monthly", ["period"])
    fits = write_table(T.term_fits(panel), f"{root}/term_fits")
    spanned = P.spanned(rolled)
    derived = {
        "term_trends": T.term_trends(fits),
        "funnel_correlations": T.funnel_correlations(fits),
        "term_trend_insights": FN.insights_from_fits(fits),
        "endpoint_trends": T.endpoint_trends(spanned),
        "purchase_deltas": T.purchase_deltas(panel),
        "metric_deltas": T.metric_deltas(panel),
        "overall_change": T.overall_change(spanned),
        "term_briefs": T.term_briefs(panel),
        "weighted_score": FN.scores_from_panel(spanned),
        "term_kpis": FN.kpis_from_panel(spanned),
        "top_terms_by_score": FN.top_terms_from_panel(spanned),
        "top_term_series": FN.series_from_panel(panel),
    }
    written = {name: write_table(df, f"{root}/{name}") for name, df in derived.items()}
    return {"funnel_panel_monthly": panel, "term_fits": fits, **written}


def shared_tables(spark: SparkSession, lines: str, rolled: DataFrame, endpoints: DataFrame, root: str) -> Prepared:
    """The stored lines with the tables that several reports start from, each computed and written once.

    Demand comes from the monthly rollup ``rolled`` and its ``endpoints``, so no funnel line is read for it.
    """
    terms = write_table(RV.keyword_terms(spark, lines), f"{root}/shared/keyword_terms")
    jobs = {
        "keyword_flags": AD.keyword_flags(spark, lines), "brand_term_flags": AD.brand_term_flags(spark, lines),
        "top_terms": AD.top_terms(spark, lines), "term_avg_volume": AD.mean_volumes(P.spanned(rolled)),
    }
    tables = {name: write_table(df, f"{root}/shared/{name}") for name, df in jobs.items()}
    return Prepared(lines, keyword_terms=terms, product_rollup=terms, endpoint_labels=T.trend_labels(endpoints), **tables)


def report_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Take in all new files, bring the panel up to date and write every trend, ranking and ad report in one run.

    Give the same ``out_dir`` again to go on from its last run.  Returns one row per output of this run: its name, the folder
    written, its row count and the run's folder.  The typed tables hold the new files; they are left out if there are none.
    """
    base = out_dir or run_dir(spark, "report_refresh")
    root = f"{base}/runs/{uuid.uuid4().hex}"
    arrived = store_new_files(spark, data_dir, f"{base}/lines")
    lines = every_arrival(f"{base}/lines")

    catalog = IN.report_file_catalog(spark, data_dir, f"{root}/report_file_catalog")
    written = {"report_file_catalog": (f"{root}/report_file_catalog", catalog)}
    if arrived is not None:
        written |= typed_tables(spark, arrived, root)
    rolled = funnel_rollup_upsert(spark, lines, f"{base}/rollup")
    tables = funnel_tables(rolled, root)
    lines = shared_tables(spark, lines, rolled, tables["endpoint_trends"], root)
    tables |= {name: job(spark, lines, f"{root}/{name}") for name, job in EXPORTED.items()}
    for name, job in TABLES.items():
        tables[name] = write_table(job(spark, lines), f"{root}/{name}")
        # A later report may start from this one.
        lines = Prepared(lines, **{name: tables[name]})
    written |= {name: (f"{root}/{name}", table) for name, table in tables.items()}

    rows = [(name, path, table.count()) for name, (path, table) in written.items()]
    out = spark.createDataFrame(rows, "output string, path string, rows bigint")
    return out.withColumn("run", F.lit(root))
