"""Advertising measures per product (ASIN) and search term.

Plan shape for the product reports: Sponsored Products rows are cleaned and pre-aggregated per
(campaign, term) with sums and non-null counts, so means stay exact.  Only then are they dealt by term, joined to the
distinct (asin, campaign) bridge and summed again per (asin, term).  The big side is reduced before any join, a hot
term has at most one row per campaign by then, and a campaign shared by several ASINs counts in full for each of
them.  The rows that the bridge multiplies stay where they are: they are summed without another shuffle.  Per-ASIN and per-term side tables (share unit, baseline, flags, top-term shares,
trends) are one row per key and joined by equality.  Join strategy is left to the optimizer: AQE broadcasts a
side it has measured as small and otherwise sort-merges, splitting skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerscope.functions import rules
from sellerscope.functions.cleaning import MONEY, clean_double, clean_money
from sellerscope.sources.tables import LINE_KEY, once_per_line

MATCH_TYPES = ["EXACT", "PHRASE", "BROAD"]
SP_FLAGS = {m: f"sp_{m.lower()}" for m in MATCH_TYPES}

# Measures of a search term row: means of the first two, sums of the others.
MEANS = ["rank", "share"]
SUMS = {"impressions": "bigint", "clicks": "bigint", "spend": MONEY, "orders": "bigint", "sales": MONEY}


def _each_line_once(rows: DataFrame, columns: list[str] | None, together: list[str] | None = None) -> DataFrame:
    """Each line once, with the line key and ``columns`` (None for all): nothing else is read or shuffled."""
    return once_per_line(rows if columns is None else rows.select(*LINE_KEY, *columns), together)


def sp_rows(
    sp_search_terms: DataFrame, columns: list[str] | None = None, together: list[str] | None = None
) -> DataFrame:
    """Sponsored Products rows, each line once, with a term, cleaned and typed.

    Columns: file_id, line_no, report_date, campaign_name, match_type, term, rank, share (cleaned, not
    rescaled), impressions, clicks, spend, orders (7-day), sales (7-day).  ``columns`` names those a job needs
    beside the line key; ``together`` is as for ``once_per_line``.
    """
    df = sp_search_terms.where(F.col("customer_search_term").isNotNull()).select(
        "file_id",
        "line_no",
        "report_date",
        "campaign_name",
        "match_type",
        F.col("customer_search_term").alias("term"),
        F.col("impression_rank").cast("double").alias("rank"),
        clean_double("impression_share").alias("share"),
        F.col("impressions").cast("bigint").alias("impressions"),
        F.col("clicks").cast("bigint").alias("clicks"),
        clean_money("spend").alias("spend"),
        F.col("orders_7d").cast("bigint").alias("orders"),
        clean_money("sales_7d").alias("sales"),
    )
    return _each_line_once(df, columns, together)


def sb_rows(sb_search_terms: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Sponsored Brands rows, each line once, with a term, cleaned, typed and attribution resolved.

    orders and sales are the 14-day pair when 14-day orders exist, else the 7-day pair; ``window`` says which.
    """
    use_14 = F.col("orders_14d").isNotNull()
    df = sb_search_terms.where(F.col("customer_search_term").isNotNull()).select(
        "file_id",
        "line_no",
        "report_date",
        "campaign_name",
        "match_type",
        F.col("customer_search_term").alias("term"),
        F.col("impression_rank").cast("double").alias("rank"),
        clean_double("impression_share").alias("share"),
        F.col("impressions").cast("bigint").alias("impressions"),
        F.col("clicks").cast("bigint").alias("clicks"),
        clean_money("spend").alias("spend"),
        F.when(use_14, F.col("orders_14d")).otherwise(F.col("orders_7d")).cast("bigint").alias("orders"),
        F.when(use_14, clean_money("sales_14d")).otherwise(clean_money("sales_7d")).alias("sales"),
        F.when(use_14, F.lit(14)).otherwise(F.lit(7)).alias("window"),
    )
    return _each_line_once(df, columns)


def asin_campaigns(advertised_products: DataFrame) -> DataFrame:
    """The distinct (asin, campaign_name) bridge; an ASIN-campaign pair repeats across ad groups and files."""
    return (
        advertised_products.select(F.col("advertised_asin").alias("asin"), "campaign_name")
        .where(F.col("asin").isNotNull() & F.col("campaign_name").isNotNull())
        .distinct()
    )


def scope_to_asin(rows: DataFrame, bridge: DataFrame) -> DataFrame:
    """Row-level scoping: each search term row once per ASIN its campaign advertises."""
    return rows.join(bridge, "campaign_name")


def _partial_sums(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Sums, and counts for the means, of the measures that ``rows`` has."""
    means = [m for m in MEANS if m in rows.columns]
    return rows.groupBy(*keys).agg(
        *[F.sum(m).alias(f"{m}_sum") for m in means],
        *[F.count(m).alias(f"{m}_n") for m in means],
        *[F.sum(m).alias(m) for m in SUMS if m in rows.columns],
    )


def zero_filled(name: str, type_name: str):
    """The summed column ``name`` in its type, 0 where nothing was summed."""
    return F.coalesce(F.col(name), F.lit(0)).cast(type_name).alias(name)


def _finish_rollup(sums: DataFrame, keys: list[str]) -> DataFrame:
    return sums.select(
        *keys,
        *[F.try_divide(F.col(f"{m}_sum"), F.col(f"{m}_n")).alias(m) for m in MEANS if f"{m}_n" in sums.columns],
        *[zero_filled(m, type_name) for m, type_name in SUMS.items() if m in sums.columns],
    )


def campaign_term_sums(rows: DataFrame) -> DataFrame:
    """Per (campaign, term): summed impressions, clicks, spend, orders and sales (nulls add nothing)."""
    return rows.groupBy("campaign_name", "term").agg(
        *[F.sum(c).alias(c) for c in SUMS]
    )


def term_rollup(rows: DataFrame, bridge: DataFrame, keywords: DataFrame | None = None) -> DataFrame:
    """Per (asin, term): mean rank and share over non-null values; summed impressions, clicks, spend, orders
    and sales (nulls add nothing, all-null 0).  Shares are not rescaled.  Measures that ``rows`` lacks are left
    out.

    ``keywords`` (see ``campaign_keywords``) adds the columns of ``sp_keyword_flags``, null for a term that is no keyword.
    They travel with the sums, which takes no join of the finished terms; a keyword without ad rows adds no term.
    """
    per_campaign = _partial_sums(rows, ["campaign_name", "term"])
    if keywords is not None:
        marks = keywords.select("campaign_name", "term", *[(F.col("match_type") == m).alias(f) for m, f in SP_FLAGS.items()])
        per_campaign = per_campaign.withColumn("has_rows", F.lit(True)).unionByName(marks, allowMissingColumns=True)
    scoped = scope_to_asin(per_campaign.repartition("term"), bridge)
    flags = [] if keywords is None else list(SP_FLAGS.values())
    any_of = ["has_rows", *flags] if flags else []
    summed = scoped.groupBy("asin", "term").agg(
        *[F.sum(c).alias(c) for c in per_campaign.columns if c not in ("campaign_name", "term", *any_of)],
        *[F.bool_or(c).alias(c) for c in any_of],
    )
    return _finish_rollup(summed.where("has_rows") if flags else summed, ["asin", "term", *flags])


def brand_rollup(rows: DataFrame) -> DataFrame:
    """Per term over all campaigns and match types: the same measures as ``term_rollup``."""
    return _finish_rollup(_partial_sums(rows, ["term"]), ["term"])


SHARE_UNITS = ("auto", "percent", "fraction")


def normalize_share(terms: DataFrame, by: list[str] | None = None, unit: str = "auto") -> DataFrame:
    """Shares on a 0-100 scale: a group whose largest share is <= 1 holds fractions and is multiplied by 100.

    ``by`` lists the grouping columns (``["asin"]`` for product reports, empty for the brand report).  Adds
    ``share_pct``; a null share stays null.  ``unit="percent"`` or ``"fraction"`` states the unit instead of
    guessing it per group.
    """
    if unit not in SHARE_UNITS:
        raise ValueError(f"unit must be one of {SHARE_UNITS}, not {unit!r}")
    if unit != "auto":
        return terms.withColumn("share_pct", F.col("share") * (100.0 if unit == "fraction" else 1.0))
    keys = by if by is not None else ["asin"]
    scale = F.when(F.col("max_share") <= 1, F.lit(100.0)).otherwise(F.lit(1.0))
    if keys:
        maxima = terms.groupBy(*keys).agg(F.max("share").alias("max_share"))
        # One small row per group; the terms stay where they are.
        joined = terms.join(F.broadcast(maxima), keys, "left")
    else:
        # The largest share overall, as a scalar subquery evaluated once.
        joined = terms.withColumn("max_share", terms.agg(F.max("share")).scalar())
    return joined.withColumn("share_pct", F.col("share") * scale).drop("max_share")


def ad_ratios(terms: DataFrame, share: str = "share_pct") -> DataFrame:
    """Adds available impressions, CTR, ACoS and ACR.

    available = impressions / (share / 100); ctr = 100 clicks / available; acos = 100 spend / sales;
    acr = 100 orders / clicks.  A zero or null denominator gives null.
    """
    available = F.try_divide(F.col("impressions").cast("double"), F.col(share) / 100.0)
    return terms.select(
        "*",
        available.alias("available"),
        F.try_divide(F.col("clicks") * 100.0, available).alias("ctr"),
        F.try_divide(F.col("spend").cast("double") * 100.0, F.col("sales").cast("double")).alias("acos"),
        F.try_divide(F.col("orders") * 100.0, F.col("clicks").cast("double")).alias("acr"),
    )


def acr(orders: str = "orders", clicks: str = "clicks"):
    return F.try_divide(F.col(orders) * 100.0, F.col(clicks).cast("double"))


def product_baselines(business_report: DataFrame) -> DataFrame:
    """Conversion baseline per child ASIN: unit_session_percentage, without %, of its first row.

    "First" is the smallest (file_id, line_no).  That row's text decides: empty or ``n/a`` gives null.
    """
    first = business_report.where(F.col("child_asin").isNotNull()).groupBy("child_asin").agg(
        F.min_by("unit_session_percentage", F.struct("file_id", "line_no")).alias("usp")
    )
    return first.select(F.col("child_asin").alias("asin"), clean_double("usp", "%").alias("baseline"))


def attach_baseline(terms: DataFrame, baselines: DataFrame) -> DataFrame:
    return terms.join(baselines, "asin", "left")


def baseline_delta(acr_col: str = "acr", baseline_col: str = "baseline"):
    """ACR minus baseline, rounded half up to 2 decimals; null if either is null."""
    return F.round(F.col(acr_col) - F.col(baseline_col), 2)


def categorize(terms: DataFrame) -> DataFrame:
    """Adds ``category`` and ``action`` from acr, baseline and rank."""
    return terms.withColumn("category", rules.term_category("acr", "baseline", "rank")).withColumn(
        "action", rules.recommended_action("category")
    )


def campaign_keywords(targeting_keywords: DataFrame) -> DataFrame:
    """The distinct (campaign, keyword, match type) of exact, phrase and broad keywords.

    Match types compare exactly and in upper case; expressions and other match types never match.
    """
    kw = targeting_keywords.where(F.col("match_type").isin(MATCH_TYPES) & F.col("targeting").isNotNull())
    return kw.select("campaign_name", F.col("targeting").alias("term"), "match_type").distinct()


def sp_keyword_flags(targeting_keywords: DataFrame, bridge: DataFrame) -> DataFrame:
    """Per (asin, keyword): whether the keyword is bid on as EXACT, PHRASE or BROAD in the ASIN's campaigns."""
    scoped = campaign_keywords(targeting_keywords).join(bridge, "campaign_name")
    return scoped.groupBy("asin", "term").agg(*[F.bool_or(F.col("match_type") == m).alias(f) for m, f in SP_FLAGS.items()])


def sb_term_flags(sb_search_terms: DataFrame) -> DataFrame:
    """Per term: whether some Sponsored Brands row has it with match type EXACT, PHRASE or BROAD."""
    sb = sb_search_terms.where(F.col("customer_search_term").isNotNull())
    return sb.groupBy(F.col("customer_search_term").alias("term")).agg(
        *[F.bool_or(F.col("match_type") == m).alias(f"sb_{m.lower()}") for m in MATCH_TYPES]
    )


def first_top_terms(top_search_terms: DataFrame) -> DataFrame:
    """One top search terms row per term: the one with the smallest (file_id, line_no)."""
    shares = [f"{kind}_share_{i}" for kind in ("click", "conversion") for i in (1, 2, 3)]
    first = top_search_terms.where(F.col("search_term").isNotNull()).groupBy("search_term").agg(
        F.min_by(F.struct(*shares), F.struct("file_id", "line_no")).alias("row")
    )
    return first.select(F.col("search_term").alias("term"), *[F.col("row")[s].alias(s) for s in shares])


def top3_and_intensity(top: DataFrame) -> DataFrame:
    """Top-three totals, remaining share and competitive intensity for clicks and conversions."""
    cols = []
    for prefix, kind in (("click", "click"), ("conv", "conversion")):
        a, b, c = (F.col(f"{kind}_share_{i}") for i in (1, 2, 3))
        top3 = a + b + c
        remaining = F.lit(100.0) - top3
        cols += [
            top3.alias(f"{prefix}_top3"),
            remaining.alias(f"{prefix}_remaining"),
            rules.competitive_intensity(c, remaining).alias(f"{prefix}_intensity"),
        ]
    return top.select("*", *cols)
