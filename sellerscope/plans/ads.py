"""Advertising jobs: per-product search term reports, the impression-share scorecard and its triage lists.

Each job takes a Spark session and the folder holding the landing tables and returns a DataFrame.  The product
jobs share one plan: Sponsored Products rows once per line, cleaned, summed per (campaign, term), joined to the
distinct (asin, campaign) bridge and summed per (asin, term).  Side tables (baselines, keyword flags, top search
term shares, funnel trends and volumes) are reduced to one row per key before they are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerscope.functions import rules
from sellerscope.functions.cleaning import clean_double, clean_money
from sellerscope.operators import ads as A
from sellerscope.operators import panel as P
from sellerscope.operators import trends as T
from sellerscope.operators.ranking import number_rows
from sellerscope.session import run_dir
from sellerscope.sources.exports import land_files
from sellerscope.sources.sinks import write_report, write_report_csv, write_table
from sellerscope.sources.tables import Prepared, once_per_line, prepared, read_raw

# Order threshold that separates scorecard terms from low-order terms.
MIN_ORDERS = 3
# Mean search volume per panel period from which a low-order term counts as high volume.
HIGH_VOLUME = 1000.0
# Length of the high-volume opportunity list per product.
OPPORTUNITIES = 10


# --- shared inputs ---------------------------------------------------------------------------------------

# The lines of one campaign and term are bounded by its days, ad groups and targets.
CAMPAIGN_TERM = ["campaign_name", "term"]


def sp_terms(
    spark: SparkSession, data_dir: str, columns: list[str], together: list[str] | None = None
) -> DataFrame:
    """Sponsored Products rows once per line, with a term: the line key and ``columns``, cleaned and typed."""
    return A.sp_rows(read_raw(spark, data_dir, "sp_search_terms"), columns, together)


def sb_terms(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Sponsored Brands rows once per line, with a term: the line key and ``columns``, attribution resolved."""
    return A.sb_rows(read_raw(spark, data_dir, "sb_search_terms"), columns)


def bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (asin, campaign_name) pairs of the advertised products report."""
    return A.asin_campaigns(read_raw(spark, data_dir, "advertised_products"))


def baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(asin, baseline) from the first business report row of each child ASIN."""
    return A.product_baselines(read_raw(spark, data_dir, "business_report"))


ALL_MEASURES = [*A.MEANS, *A.SUMS]


def product_rollup(spark: SparkSession, data_dir: str, measures: list[str]) -> DataFrame:
    """Per (asin, term) the named measures: mean rank and share (not rescaled), summed impressions, clicks, spend,
    orders, sales."""
    ready = getattr(data_dir, "tables", {}).get("product_rollup")
    if ready is not None:
        return ready.select("asin", "term", *measures)
    rows = sp_terms(spark, data_dir, [*CAMPAIGN_TERM, *measures], CAMPAIGN_TERM)
    return A.term_rollup(rows, bridge(spark, data_dir))


def with_rollup(spark: SparkSession, data_dir: str) -> Prepared:
    """The folder with its ``product_rollup`` of all measures written once, for reports that read it more than once."""
    if "product_rollup" in getattr(data_dir, "tables", {}):
        return data_dir
    path = f"{run_dir(spark, 'product_rollup')}/table"
    return Prepared(data_dir, product_rollup=write_table(product_rollup(spark, data_dir, ALL_MEASURES), path))


def product_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct (asin, term) pairs: search terms of the campaigns that advertise each ASIN."""
    rows = read_raw(spark, data_dir, "sp_search_terms").select("campaign_name", F.col("customer_search_term").alias("term"))
    rows = rows.where(F.col("term").isNotNull()).distinct()
    return A.scope_to_asin(rows, bridge(spark, data_dir)).select("asin", "term").distinct()


@prepared
def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """One top search terms row per term (smallest file_id, line_no), its six shares."""
    return A.first_top_terms(read_raw(spark, data_dir, "top_search_terms"))


@prepared
def term_avg_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """(term, avg_volume): mean query_volume of each funnel term over the zero-filled monthly panel.

    Every panel term has one row per observed month, so the mean is the term's total volume over the number of
    observed months; the grid itself is never built.
    """
    raw = read_raw(spark, data_dir, "search_funnel")
    rolled = P.rollup(P.funnel_rows(raw, ["query_volume"]), "month")
    return mean_volumes(P.spanned(rolled, P.observed_periods(raw, "month")))


def mean_volumes(rolled: DataFrame) -> DataFrame:
    """(term, avg_volume) from the ``spanned`` rows of a monthly rollup."""
    return rolled.groupBy("term").agg(P.panel_mean("query_volume").alias("avg_volume"))


def with_avg_volume(terms: DataFrame, volumes: DataFrame) -> DataFrame:
    """Adds ``avg_volume``; 0 for a term the funnel report lacks."""
    joined = terms.join(volumes, "term", "left")
    return joined.select(*terms.columns, F.coalesce(F.col("avg_volume"), F.lit(0.0)).alias("avg_volume"))


# --- rollups and ratios ----------------------------------------------------------------------------------

def scope_to_asin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each Sponsored Products row once per ASIN its campaign advertises."""
    scoped = A.scope_to_asin(sp_terms(spark, data_dir, ["campaign_name", "term"]), bridge(spark, data_dir))
    return scoped.select("asin", "file_id", "line_no", "campaign_name", "term")


def term_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (asin, term): mean rank and share, summed impressions, clicks, spend, orders and sales."""
    return product_rollup(spark, data_dir, ALL_MEASURES)


def normalize_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ASIN's term shares on a 0-100 scale (fractions when the ASIN's largest share is <= 1)."""
    normalized = A.normalize_share(product_rollup(spark, data_dir, ["share"]), ["asin"])
    return normalized.select("asin", "term", "share", "share_pct")


def _ratios(terms: DataFrame) -> DataFrame:
    return A.ad_ratios(A.normalize_share(terms, ["asin"])).drop("share").withColumnRenamed("share_pct", "share")


def _product_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ratios(product_rollup(spark, data_dir, ALL_MEASURES))


def ad_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Available impressions, CTR, ACoS and ACR per (asin, term), shares on the percent scale."""
    return _product_ratios(spark, data_dir).select("asin", "term", "share", "available", "ctr", "acos", "acr")


def attach_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion baseline of each advertised ASIN; null when the business report has none."""
    asins = read_raw(spark, data_dir, "advertised_products").select(F.col("advertised_asin").alias("asin"))
    asins = asins.where(F.col("asin").isNotNull()).distinct()
    return A.attach_baseline(asins, baselines(spark, data_dir))


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    terms = product_rollup(spark, data_dir, ["rank", "clicks", "orders"]).withColumn("acr", A.acr())
    terms = A.attach_baseline(terms, baselines(spark, data_dir))
    return A.categorize(terms.withColumn("delta", A.baseline_delta()))


def baseline_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """ACR, baseline and their difference (2 decimals) per (asin, term)."""
    return _classified(spark, data_dir).select("asin", "term", "acr", "baseline", "delta")


def categorize_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Performance category of every (asin, term) against the ASIN's baseline and the term's rank."""
    return _classified(spark, data_dir).select("asin", "term", "rank", "acr", "baseline", "category")


def recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested action per (asin, term) from its performance category."""
    return _classified(spark, data_dir).select("asin", "term", "category", "action")


def split_by_orders(spark: SparkSession, data_dir: str, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Each (asin, term) with its orders, tiered at ``min_orders``."""
    terms = product_rollup(spark, data_dir, ["orders"])
    tier = F.when(F.col("orders") >= min_orders, "at_least_3").otherwise("under_3")
    return terms.select("asin", "term", "orders", tier.alias("tier"))


PRODUCT_REPORT_COLUMNS = [
    "asin", "term", "rank", "share", "impressions", "clicks", "ctr", "orders", "acos", "acr", "baseline", "delta",
]


def product_term_report_frame(
    spark: SparkSession, data_dir: str, terms: DataFrame | None = None, more: list | None = None
) -> DataFrame:
    """The report on ``terms`` (by default the folder's product rollup), and the columns ``more`` of them."""
    terms = product_rollup(spark, data_dir, ALL_MEASURES) if terms is None else terms
    terms = A.attach_baseline(_ratios(terms), baselines(spark, data_dir))
    return terms.withColumn("delta", A.baseline_delta()).select(*PRODUCT_REPORT_COLUMNS, *(more or []))


def product_term_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per (asin, term): rank, share, impressions, CTR, orders, ACoS, ACR, baseline and delta, any order count.

    Written once as a table and exported from it as header CSV, one folder per ASIN.
    """
    return write_report(product_term_report_frame(spark, with_rollup(spark, data_dir)), out_dir or run_dir(spark, "product_term_report"), ["asin"])


BRAND_REPORT_COLUMNS = ["term", "rank", "share", "impressions", "clicks", "ctr", "orders", "acos", "acr"]


def brand_term_report_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    rolled = A.brand_rollup(sb_terms(spark, data_dir, ["term", *ALL_MEASURES]))
    ratios = A.ad_ratios(A.normalize_share(rolled, []))
    return ratios.drop("share").withColumnRenamed("share_pct", "share").select(*BRAND_REPORT_COLUMNS)


def brand_term_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sponsored Brands terms over all campaigns: rank, share, impressions, CTR, orders, ACoS and ACR.

    Written once as a table and exported from it as header CSV.
    """
    path = out_dir or run_dir(spark, "brand_term_report")
    table = write_table(brand_term_report_frame(spark, data_dir), f"{path}/table")
    write_report_csv(table, f"{path}/csv")
    return table


def asin_portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ASIN: distinct terms, total impressions, clicks, spend, orders and sales, ACoS, ACR and baseline."""
    per_asin = product_rollup(spark, data_dir, [*A.SUMS]).groupBy("asin").agg(
        F.count(F.lit(1)).alias("terms"),
        *[F.sum(c).alias(c) for c in A.SUMS],
    )
    ratios = per_asin.select(
        "asin", "terms", "impressions", "clicks", F.col("spend").cast("decimal(18,2)").alias("spend"), "orders",
        F.col("sales").cast("decimal(18,2)").alias("sales"),
        F.try_divide(F.col("spend").cast("double") * 100.0, F.col("sales").cast("double")).alias("acos"),
        A.acr().alias("acr"),
    )
    return A.attach_baseline(ratios, baselines(spark, data_dir))


def campaign_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign: ASINs it advertises, distinct search terms, totals of impressions, clicks, spend, orders
    and sales, with ACoS and ACR.  Totals are over the campaign's own rows, never multiplied by its ASINs."""
    rows = sp_terms(spark, data_dir, ["campaign_name", "term", *A.SUMS])
    per_campaign = A.campaign_term_sums(rows).groupBy("campaign_name").agg(
        F.count(F.lit(1)).alias("terms"),
        *[F.sum(c).alias(c) for c in A.SUMS],
    )
    asins = bridge(spark, data_dir).groupBy("campaign_name").agg(F.count(F.lit(1)).alias("asins"))
    joined = per_campaign.join(asins, "campaign_name", "left")
    return joined.select(
        "campaign_name",
        F.coalesce(F.col("asins"), F.lit(0)).cast("bigint").alias("asins"),
        "terms",
        F.coalesce("impressions", F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce("clicks", F.lit(0)).cast("bigint").alias("clicks"),
        F.coalesce("spend", F.lit(0)).cast("decimal(18,2)").alias("spend"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("sales", F.lit(0)).cast("decimal(18,2)").alias("sales"),
        F.try_divide(F.col("spend").cast("double") * 100.0, F.col("sales").cast("double")).alias("acos"),
        A.acr().alias("acr"),
    )


def wasted_spend_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ASIN, search terms that cost money but brought no orders, most spend first: candidates for negative
    keywords.  position numbers them within the ASIN by spend descending, then term."""
    terms = product_rollup(spark, data_dir, ["clicks", "spend", "orders"])
    terms = terms.where((F.col("spend") > 0) & (F.col("orders") == 0))
    numbered = number_rows(terms, ["asin"], [F.desc("spend"), F.asc("term")])
    return numbered.select("asin", "position", "term", "clicks", "spend")


# --- targeting and competition ---------------------------------------------------------------------------

@prepared
def keyword_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """(asin, term, sp_exact, sp_phrase, sp_broad) of every Sponsored Products keyword."""
    return A.sp_keyword_flags(read_raw(spark, data_dir, "targeting_keywords"), bridge(spark, data_dir))


@prepared
def brand_term_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """(term, sb_exact, sb_phrase, sb_broad) of every Sponsored Brands search term."""
    return A.sb_term_flags(read_raw(spark, data_dir, "sb_search_terms"))


def _flags(spark: SparkSession, data_dir: str, terms: DataFrame) -> DataFrame:
    """Adds sp_exact, sp_phrase, sp_broad (booleans) to (asin, term) rows."""
    return terms.join(keyword_flags(spark, data_dir), ["asin", "term"], "left")


def _sb_flags(spark: SparkSession, data_dir: str, terms: DataFrame) -> DataFrame:
    """Adds sb_exact, sb_phrase, sb_broad (booleans) to rows keyed by term."""
    return terms.join(brand_term_flags(spark, data_dir), "term", "left")


def sp_targeting_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each (asin, term) is bid on as an exact, phrase or broad keyword in the ASIN's campaigns."""
    pairs = product_terms(spark, data_dir)
    flagged = _flags(spark, data_dir, pairs)
    return flagged.select(
        "asin", "term", *[rules.targeted_flag(f"sp_{m.lower()}").alias(f"sp_{m.lower()}") for m in A.MATCH_TYPES]
    )


def sb_targeting_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each Sponsored Products search term appears in Sponsored Brands reports, per match type."""
    terms = read_raw(spark, data_dir, "sp_search_terms").select(F.col("customer_search_term").alias("term"))
    terms = terms.where(F.col("term").isNotNull()).distinct()
    flagged = _sb_flags(spark, data_dir, terms)
    return flagged.select(
        "term", *[rules.targeted_flag(f"sb_{m.lower()}").alias(f"sb_{m.lower()}") for m in A.MATCH_TYPES]
    )


COVERAGE_NAMES = [
    ("SP Exact", "sp_exact"), ("SP Phrase", "sp_phrase"), ("SP Broad", "sp_broad"),
    ("SB Exact", "sb_exact"), ("SB Phrase", "sb_phrase"), ("SB Broad", "sb_broad"),
]


def _coverage(flagged: DataFrame) -> list:
    flags = [(name, F.coalesce(F.col(c), F.lit(False))) for name, c in COVERAGE_NAMES]
    return [rules.joined_names(flags, True).alias("targeted"), rules.joined_names(flags, False).alias("untargeted")]


def with_keyword_flags(spark: SparkSession, data_dir: str, terms: DataFrame) -> DataFrame:
    """Adds 'Targeted' or 'Not Targeted' per ad type and match type to rows keyed by asin and term."""
    flagged = _sb_flags(spark, data_dir, _flags(spark, data_dir, terms))
    return flagged.select(*terms.columns, *[rules.targeted_flag(c).alias(c) for _, c in COVERAGE_NAMES])


def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which SP and SB match types target each (asin, term), and which do not."""
    pairs = product_terms(spark, data_dir)
    flagged = _sb_flags(spark, data_dir, _flags(spark, data_dir, pairs))
    return flagged.select("asin", "term", *_coverage(flagged))


def top3_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined click and conversion share of the top three products per term."""
    top = top_terms(spark, data_dir)
    click = F.col("click_share_1") + F.col("click_share_2") + F.col("click_share_3")
    conv = F.col("conversion_share_1") + F.col("conversion_share_2") + F.col("conversion_share_3")
    return top.select("term", click.alias("click_top3"), conv.alias("conversion_top3"))


COMPETITION_COLUMNS = [
    "click_top3", "click_remaining", "click_intensity", "conv_top3", "conv_remaining", "conv_intensity",
]


def competitive_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-three share, remaining share and intensity for clicks and conversions per term."""
    return A.top3_and_intensity(top_terms(spark, data_dir)).select("term", *COMPETITION_COLUMNS)


def market_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fragmented, moderate or concentrated click and conversion markets per term."""
    scored = A.top3_and_intensity(top_terms(spark, data_dir))
    both = F.col("click_intensity").isNotNull() & F.col("conv_intensity").isNotNull()
    return scored.select(
        "term",
        F.when(both, rules.market_structure("click_intensity")).alias("click_structure"),
        F.when(both, rules.market_structure("conv_intensity")).alias("conv_structure"),
    )


TOP_SHARE_COLUMNS = [f"{kind}_share_{i}" for kind in ("click", "conversion") for i in (1, 2, 3)]


def attach_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-three product shares of each (asin, term) from the top search terms report."""
    pairs = product_terms(spark, data_dir)
    return pairs.join(top_terms(spark, data_dir), "term", "left").select("asin", "term", *TOP_SHARE_COLUMNS)


def brand_competition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sponsored Brands terms with top-three concentration and competitive intensity.

    A term the top search terms report lacks has null top-three shares, remaining 0 and intensity 0.
    """
    terms = read_raw(spark, data_dir, "sb_search_terms").select(F.col("customer_search_term").alias("term"))
    terms = terms.where(F.col("term").isNotNull()).distinct()
    scored = A.top3_and_intensity(top_terms(spark, data_dir)).select("term", *COMPETITION_COLUMNS, F.lit(True).alias("_hit"))
    joined = terms.join(scored, "term", "left")
    absent = F.col("_hit").isNull()
    cols = []
    for prefix in ("click", "conv"):
        cols += [
            F.col(f"{prefix}_top3"),
            F.when(absent, F.lit(0.0)).otherwise(F.col(f"{prefix}_remaining")).alias(f"{prefix}_remaining"),
            F.when(absent, F.lit(0.0)).otherwise(F.col(f"{prefix}_intensity")).alias(f"{prefix}_intensity"),
        ]
    return joined.select("term", *cols)


# --- funnel context for ad terms -------------------------------------------------------------------------

@prepared
def endpoint_labels(spark: SparkSession, data_dir: str, freq: str = "month") -> DataFrame:
    """Trend labels of each funnel term over its panel by ``month`` or ``week``."""
    raw = read_raw(spark, data_dir, "search_funnel")
    rolled = P.rollup(P.funnel_rows(raw, [m for _, m in T.ENDPOINT_METRICS]), freq)
    return T.trend_labels(T.endpoint_trends(P.spanned(rolled, P.observed_periods(raw, freq))))


TREND_COLUMNS = ["vol_trend", "imp_trend", "click_trend", "purch_trend"]


def with_trends(terms: DataFrame, labels: DataFrame) -> DataFrame:
    """Adds the four endpoint trend labels and ``points``; 'N/A' and 0 for terms the funnel report lacks."""
    joined = terms.join(labels, "term", "left")
    return joined.select(
        *[c for c in terms.columns],
        *[F.coalesce(F.col(c), F.lit("N/A")).alias(c) for c in TREND_COLUMNS],
        F.coalesce(F.col("points"), F.lit(0)).cast("bigint").alias("points"),
    )


def attach_trends(spark: SparkSession, data_dir: str, freq: str = "month") -> DataFrame:
    """Funnel endpoint trend labels of each (asin, term), 'N/A' where the funnel report lacks the term."""
    pairs = product_terms(spark, data_dir)
    return with_trends(pairs, endpoint_labels(spark, data_dir, freq))


def attach_avg_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean monthly search volume of each (asin, term) from the funnel report, 0 when absent."""
    pairs = product_terms(spark, data_dir)
    return with_avg_volume(pairs, term_avg_volume(spark, data_dir))


# --- scorecard -------------------------------------------------------------------------------------------

SCORECARD_COLUMNS = [
    "asin", "term", "rank", "share", "impressions", "clicks", "orders", "acr", "baseline", "delta", "category",
]


def scorecard_frame(spark: SparkSession, data_dir: str, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Terms with at least ``min_orders`` orders per ASIN, shares rescaled among the kept terms, categorised."""
    kept = product_rollup(spark, data_dir, ["rank", "share", "impressions", "clicks", "orders"])
    kept = kept.where(F.col("orders") >= min_orders)
    terms = A.normalize_share(kept, ["asin"]).drop("share").withColumnRenamed("share_pct", "share")
    terms = A.attach_baseline(terms.withColumn("acr", A.acr()), baselines(spark, data_dir))
    terms = terms.withColumn("delta", A.baseline_delta())
    return terms.withColumn("category", rules.term_category("acr", "baseline", "rank")).select(*SCORECARD_COLUMNS)


def impression_share_scorecard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per ASIN, the terms with at least three orders: share, ACR, baseline gap and performance category.

    Written once as a table and exported from it as header CSV, one folder per ASIN.
    """
    return write_report(scorecard_frame(spark, with_rollup(spark, data_dir)), out_dir or run_dir(spark, "impression_share_scorecard"), ["asin"])


def export_scorecard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The impression share scorecard from raw export files alone, as at the start of a session.

    The landing tables, the files that could not be read, and the scorecard (as a table and as CSV by ASIN) are written.
    """
    root = out_dir or run_dir(spark, "export_scorecard")
    files = read_raw(spark, data_dir, "export_files", ["file_id", "file_name", "content"])
    sized = files.withColumns({"size_bytes": F.octet_length("content").cast("long"), "modified_at": F.lit(None).cast("timestamp")})
    land_files(sized, f"{root}/landing")
    return impression_share_scorecard(spark, f"{root}/landing", f"{root}/scorecard")


def action_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard terms numbered within (asin, category) by orders descending, then term."""
    card = scorecard_frame(spark, data_dir)
    numbered = number_rows(card.select("asin", "category", "term", "orders"), ["asin", "category"], [F.desc("orders"), F.asc("term")])
    return numbered.select("asin", "category", "position", "term", "orders")


def filter_scorecard(
    spark: SparkSession, data_dir: str, category: str | None = rules.PROMISING, min_orders: int = 10
) -> DataFrame:
    """Scorecard rows of one category (None for all) with at least ``min_orders`` orders."""
    card = scorecard_frame(spark, data_dir)
    keep = F.col("orders") >= min_orders
    if category is not None:
        keep = keep & (F.col("category") == category)
    return card.where(keep).select("asin", "term", "orders", "acr", "category")


def scorecard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ASIN: scorecard terms, counts per performance group and total orders."""
    card = scorecard_frame(spark, data_dir)
    groups = [("high_performing", "High Performing"), ("promising", "Promising"), ("gray_zone", "Gray Zone")]
    return card.groupBy("asin").agg(
        F.count(F.lit(1)).alias("terms"),
        *[F.count_if(F.col("category").contains(text)).alias(name) for name, text in groups],
        F.sum("orders").alias("total_orders"),
    )


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard terms per ASIN and category."""
    return scorecard_frame(spark, data_dir).groupBy("asin", "category").agg(F.count(F.lit(1)).alias("terms"))


# --- all terms and low-order triage ----------------------------------------------------------------------

@prepared
def all_terms_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (asin, term) with core ad measures, SP and SB targeting flags, top-three shares and funnel trend
    labels, with no order threshold.  Shares are rescaled per ASIN over all its terms."""
    terms = _product_ratios(spark, data_dir).select(
        "asin", "term", "rank", "share", "impressions", "clicks", "ctr", "orders", "acr"
    )
    flagged = with_keyword_flags(spark, data_dir, terms)
    with_top = flagged.join(top_terms(spark, data_dir), "term", "left")
    click = F.col("click_share_1") + F.col("click_share_2") + F.col("click_share_3")
    conv = F.col("conversion_share_1") + F.col("conversion_share_2") + F.col("conversion_share_3")
    with_top = with_top.select(*flagged.columns, click.alias("click_top3"), conv.alias("conversion_top3"))
    return with_trends(with_top, endpoint_labels(spark, data_dir))


def low_order_terms(spark: SparkSession, data_dir: str, min_orders: int = MIN_ORDERS) -> DataFrame:
    """(asin, term) pairs with fewer than ``min_orders`` orders, with clicks, spend and mean search volume."""
    low = product_rollup(spark, data_dir, ["clicks", "spend", "orders"]).where(F.col("orders") < min_orders)
    return with_avg_volume(low.select("asin", "term", "orders", "clicks", "spend"), term_avg_volume(spark, data_dir))


def volume_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low-order terms tiered high or low by mean search volume per panel period."""
    low = low_order_terms(spark, data_dir)
    return low.select("asin", "term", "orders", "avg_volume", rules.volume_tier("avg_volume", HIGH_VOLUME).alias("tier"))


def low_order_report_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    low = low_order_terms(spark, data_dir)
    return low.select(
        "asin", "term", "orders", "clicks", "spend", "avg_volume",
        rules.volume_tier("avg_volume", HIGH_VOLUME).alias("tier"),
    )


def low_order_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per ASIN, terms with fewer than three orders: clicks, spend, mean search volume and volume tier.

    Written once as a table and exported from it as header CSV, one folder per ASIN.
    """
    return write_report(low_order_report_frame(spark, data_dir), out_dir or run_dir(spark, "low_order_report"), ["asin"])


def high_volume_opportunities(spark: SparkSession, data_dir: str, k: int = OPPORTUNITIES) -> DataFrame:
    """Per ASIN, the top ``k`` low-order terms with mean search volume of at least 1,000, by volume."""
    low = low_order_terms(spark, data_dir).where(F.col("avg_volume") >= HIGH_VOLUME)
    order = Window.partitionBy("asin").orderBy(F.desc("avg_volume"), F.asc("term"))
    ranked = low.select("asin", F.row_number().over(order).alias("position"), "term", "orders", "avg_volume")
    return ranked.where(F.col("position") <= k)


def low_volume_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ASIN, every low-order term with mean search volume below 1,000, by volume."""
    low = low_order_terms(spark, data_dir).where(F.col("avg_volume") < HIGH_VOLUME)
    numbered = number_rows(low, ["asin"], [F.desc("avg_volume"), F.asc("term")])
    return numbered.select("asin", "position", "term", "orders", "avg_volume")


# --- report tables as loaded -----------------------------------------------------------------------------

def clean_ad_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per Sponsored Products line: cleaned share (not rescaled), spend and sales."""
    rows = read_raw(spark, data_dir, "sp_search_terms").select(
        "file_id", "line_no",
        clean_double("impression_share").alias("share"),
        clean_money("spend").alias("spend"),
        clean_money("sales_7d").alias("sales"),
    )
    return once_per_line(rows)


def resolve_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per Sponsored Brands line: 14-day orders and sales when present, else 7-day, and the window used."""
    sb = read_raw(spark, data_dir, "sb_search_terms")
    use_14 = F.col("orders_14d").isNotNull()
    rows = sb.select(
        "file_id", "line_no",
        F.when(use_14, F.col("orders_14d")).otherwise(F.col("orders_7d")).cast("bigint").alias("orders"),
        F.when(use_14, clean_money("sales_14d")).otherwise(clean_money("sales_7d")).alias("sales"),
        F.when(use_14, F.lit(14)).otherwise(F.lit(7)).alias("window"),
    )
    return once_per_line(rows)


AD_TABLES = [
    "sp_search_terms", "sb_search_terms", "advertised_products", "targeting_keywords", "business_report",
    "top_search_terms",
]
ASIN_COLUMNS = {"advertised_products": "advertised_asin", "business_report": "child_asin"}


def bundle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ad report table: distinct lines loaded and, for product tables, distinct ASINs."""
    parts = []
    for name in AD_TABLES:
        df = read_raw(spark, data_dir, name)
        asin = ASIN_COLUMNS.get(name)
        asins = F.count_distinct(asin) if asin else F.lit(None).cast("bigint")
        parts.append(df.agg(
            F.lit(name).alias("report"),
            F.count_distinct("file_id", "line_no").alias("rows"),
            asins.alias("asins"),
        ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


KEY_SOURCES = [
    ("term", "sp_search_terms", "customer_search_term"),
    ("asin", "advertised_products", "advertised_asin"),
    ("campaign", "advertised_products", "campaign_name"),
    ("keyword", "targeting_keywords", "targeting"),
]


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct search terms, ASINs, campaigns and keywords of the ad reports, compared exactly, sorted."""
    parts = [
        read_raw(spark, data_dir, table).select(F.lit(kind).alias("key_kind"), F.col(column).alias("value"))
        for kind, table, column in KEY_SOURCES
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.where(F.col("value").isNotNull()).distinct().orderBy("key_kind", "value")
