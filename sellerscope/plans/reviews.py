"""Review tables that put everything known about a search term or keyword on one row: ad results, keyword coverage,
competition and market demand.

Each starts from a report that fixes the rows; side tables have one row per key and are joined from the left, so they
add columns and never rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerscope.functions import rules
from sellerscope.functions.cleaning import MONEY, clean_money, month_end, week_start
from sellerscope.operators import ads as A
from sellerscope.operators import trends as T
from sellerscope.plans import ads as AD
from sellerscope.plans import funnel as FN
from sellerscope.session import run_dir
from sellerscope.sources.sinks import write_report, write_table
from sellerscope.sources.tables import once_per_line, prepared, read_raw


def with_competition(terms: DataFrame, top: DataFrame) -> DataFrame:
    """Adds the top three products' summed share, the rest and the competitive intensity, for clicks and conversions.

    A term without all three shares counts as one of which the top three hold nothing.
    """
    columns = []
    for prefix, kind in (("click", "click"), ("conv", "conversion")):
        first, second, third = (F.col(f"{kind}_share_{i}") for i in (1, 2, 3))
        top3 = F.coalesce(first + second + third, F.lit(0.0))
        remaining = F.lit(100.0) - top3
        columns += [
            top3.alias(f"{prefix}_top3"), remaining.alias(f"{prefix}_remaining"),
            rules.competitive_intensity(third, remaining).alias(f"{prefix}_intensity"),
        ]
    return terms.join(top, "term", "left").select(*terms.columns, *columns)


def full_scorecard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The scorecard with each term's suggested action, keyword coverage, competition and demand trends.

    Written once as a table and exported from it as header CSV, one folder per ASIN.
    """
    data_dir = AD.with_rollup(spark, data_dir)
    card = AD.scorecard_frame(spark, data_dir).withColumn("action", rules.recommended_action("category"))
    terms = with_competition(AD.with_keyword_flags(spark, data_dir, card), AD.top_terms(spark, data_dir))
    card = AD.with_trends(terms, AD.endpoint_labels(spark, data_dir))
    return write_report(card, out_dir or run_dir(spark, "full_scorecard"), ["asin"])


def low_order_triage(spark: SparkSession, data_dir: str, min_orders: int = AD.MIN_ORDERS) -> DataFrame:
    """Terms with fewer than ``min_orders`` orders per ASIN, with coverage, competition, trends, mean search volume and
    volume tier.  Shares are scaled over all terms of the ASIN."""
    low = AD.all_terms_report(spark, data_dir).where(F.col("orders") < min_orders).drop("ctr")
    low = AD.with_avg_volume(low, AD.term_avg_volume(spark, data_dir))
    return low.withColumn("tier", rules.volume_tier("avg_volume", AD.HIGH_VOLUME))


@prepared
def keyword_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product rollup with each term's keyword flags and top-three product shares.

    All three meet where the rollup has dealt its rows by term, so none of its finished rows is shuffled.
    """
    rows = AD.sp_terms(spark, data_dir, [*AD.CAMPAIGN_TERM, *AD.ALL_MEASURES], AD.CAMPAIGN_TERM)
    keywords = A.campaign_keywords(read_raw(spark, data_dir, "targeting_keywords"))
    terms = A.term_rollup(rows, AD.bridge(spark, data_dir), keywords)
    return terms.join(AD.top3_shares(spark, data_dir), "term", "left")


def product_keyword_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The product search term report with keyword coverage and top-three product shares.

    Written once as a table and exported from it as header CSV, one folder per ASIN.
    """
    terms = keyword_terms(spark, data_dir)
    if "keyword_terms" not in getattr(data_dir, "tables", {}):
        terms = write_table(terms, f"{run_dir(spark, 'keyword_terms')}/table")
    coverage = [rules.targeted_flag(flag).alias(m.lower()) for m, flag in A.SP_FLAGS.items()]
    table = AD.product_term_report_frame(spark, data_dir, terms, [*coverage, "click_top3", "conversion_top3"])
    return write_report(table, out_dir or run_dir(spark, "product_keyword_report"), ["asin"])


AD_RESULTS = {"clicks": "bigint", "spend": MONEY, "orders": "bigint", "sales": MONEY}


def demand_ads_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search term and month: searches and purchases in the market beside the results of both ad types.

    Each table is summed per (term, month) before the sums meet in one union, so a hot term costs no more than others.
    """
    def monthly(rows: DataFrame, names: dict[str, str]) -> DataFrame:
        period = month_end("report_date").alias("period")
        return rows.groupBy("term", period).agg(*[F.sum(c).alias(name) for c, name in names.items()])

    wanted = ["report_date", "term", *AD_RESULTS]
    parts = [monthly(FN.funnel_rows(spark, data_dir, ["query_volume", "purchase_count"]),
                     {"query_volume": "query_volume", "purchase_count": "purchase_count"})]
    for prefix, rows in (("sp", AD.sp_terms(spark, data_dir, wanted)), ("sb", AD.sb_terms(spark, data_dir, wanted))):
        parts.append(monthly(rows, {c: f"{prefix}_{c}" for c in AD_RESULTS}))
    types = {"query_volume": "bigint", "purchase_count": "bigint"}
    types |= {f"{prefix}_{c}": t for prefix in ("sp", "sb") for c, t in AD_RESULTS.items()}
    union = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    sums = union.groupBy("term", "period").agg(*[F.sum(c).alias(c) for c in types])
    return sums.select("term", "period", *[A.zero_filled(c, t) for c, t in types.items()])


KEYWORD_KEY = ["campaign_name", "ad_group_name", "targeting", "match_type"]


def keyword_bid_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bid and state of every exact, phrase and broad keyword beside its clicks, cost per click, orders and ad
    cost of sales.  The keyword's row in the latest file counts; files missing from the file list are the oldest."""
    files = read_raw(spark, data_dir, "report_files").select("file_id", "modified_at")
    keywords = read_raw(spark, data_dir, "targeting_keywords").where(F.col("match_type").isin(A.MATCH_TYPES))
    # Nulls sort first, so a row whose file has no time never beats one that has.
    age = F.struct("modified_at", "file_id", "line_no")
    newest = keywords.join(files, "file_id", "left").groupBy(*KEYWORD_KEY).agg(
        F.max(F.struct(age.alias("age"), "bid", "state")).alias("row"))
    rows = read_raw(spark, data_dir, "sp_search_terms").where(F.col("match_type").isin(A.MATCH_TYPES)).select(
        "file_id", "line_no", *KEYWORD_KEY, "clicks", clean_money("spend").alias("spend"),
        F.col("orders_7d").alias("orders"), clean_money("sales_7d").alias("sales"),
    )
    results = once_per_line(rows).groupBy(*KEYWORD_KEY).agg(*[F.sum(c).alias(c) for c in AD_RESULTS])
    review = newest.join(results, KEYWORD_KEY, "left").select(
        *KEYWORD_KEY, "row.bid", "row.state", *[A.zero_filled(c, t) for c, t in AD_RESULTS.items()])
    return review.select(
        "*",
        F.try_divide(F.col("spend").cast("double"), F.col("clicks").cast("double")).alias("cpc"),
        F.try_divide(F.col("spend").cast("double") * 100.0, F.col("sales").cast("double")).alias("acos"),
    )


def keyword_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search terms that sold through auto, phrase or broad targeting and that no exact keyword of the product covers: the
    next exact keywords to add, each with the campaign and target that brought most of its orders.

    Terms and keywords compare by exact text.  A row without a match type is not an exact one.  Among sources with equally
    many orders the smaller campaign name counts, then the smaller target; a missing target comes last.
    """
    rows = read_raw(spark, data_dir, "sp_search_terms").where(
        F.col("customer_search_term").isNotNull() & ~F.col("match_type").eqNullSafe("EXACT"))
    rows = once_per_line(rows.select(
        "file_id", "line_no", "campaign_name", "targeting", F.col("customer_search_term").alias("term"), "clicks",
        clean_money("spend").alias("spend"), F.col("orders_7d").alias("orders"), clean_money("sales_7d").alias("sales"),
    ))
    # Summed per source before the join, so a campaign that many products share sends few rows.
    sources = rows.groupBy("campaign_name", "targeting", "term").agg(*[F.sum(c).alias(c) for c in AD_RESULTS])
    campaigns = AD.bridge(spark, data_dir)
    order = F.struct(-F.coalesce("orders", F.lit(0)), "campaign_name", F.col("targeting").isNull(), "targeting")
    terms = sources.join(campaigns, "campaign_name").groupBy("asin", "term").agg(
        *[F.sum(c).alias(c) for c in AD_RESULTS],
        F.min_by(F.struct("campaign_name", "targeting"), order).alias("source"),
    ).where("orders > 0")
    exact = read_raw(spark, data_dir, "targeting_keywords").where("match_type = 'EXACT'")
    exact = exact.select("campaign_name", F.col("targeting").alias("term")).distinct().join(campaigns, "campaign_name")
    found = terms.join(exact.select("asin", "term"), ["asin", "term"], "left_anti")
    return found.select("asin", "term", *[A.zero_filled(c, t) for c, t in AD_RESULTS.items()], "source").select(
        "asin", "term", *AD_RESULTS,
        F.try_divide(F.col("spend").cast("double"), F.col("clicks").cast("double")).alias("cpc"),
        F.try_divide(F.col("spend").cast("double") * 100.0, F.col("sales").cast("double")).alias("acos"),
        F.col("source.campaign_name").alias("source_campaign"), F.col("source.targeting").alias("source_targeting"),
    )


def weekly_ad_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ASIN, search term and week (from Monday): ad results, their change on the week before, the market's searches and
    impression share, and the term's weekly trend labels.

    A week without ads counts as zero for the next one's change.  Rows without a date are summed under a null week.
    """
    week = week_start("report_date").alias("week")
    rows = AD.sp_terms(spark, data_dir, ["report_date", *AD.CAMPAIGN_TERM, *A.SUMS], AD.CAMPAIGN_TERM)
    sums = rows.groupBy(*AD.CAMPAIGN_TERM, week).agg(*[F.sum(c).alias(c) for c in A.SUMS])
    # Dealt by term once: summing per ASIN, comparing weeks and looking up the term's demand all happen there.
    sums = A.scope_to_asin(sums.repartition("term"), AD.bridge(spark, data_dir)).groupBy("asin", "term", "week")
    weeks = sums.agg(*[F.sum(c).alias(c) for c in A.SUMS]).select(
        "asin", "term", "week", *[A.zero_filled(c, t) for c, t in A.SUMS.items()])

    by_term = Window.partitionBy("asin", "term").orderBy("week")
    follows = F.lag("week").over(by_term) == F.date_sub("week", 7)
    changes = [
        (F.col(c) - F.when(follows, F.lag(c).over(by_term)).otherwise(F.lit(0))).cast(A.SUMS[c]).alias(f"{c}_change")
        for c in ("clicks", "spend", "orders")
    ]
    weeks = weeks.select(
        "*", F.try_divide(F.col("spend").cast("double") * 100.0, F.col("sales").cast("double")).alias("acos"),
        A.acr().alias("acr"), *changes)

    funnel = FN.term_sums(spark, data_dir, [m for _, m in T.ENDPOINT_METRICS], "week")
    # At most one entry per week of the calendar.
    demand = funnel.groupBy("term").agg(F.map_from_entries(F.collect_list(
        F.struct("period", F.struct("query_volume", "impression_share")))).alias("demand"))
    terms = demand.join(T.trend_labels(T.endpoint_trends(funnel)), "term")
    found = F.col("demand")[F.col("week")]
    return weeks.join(terms, "term", "left").select(
        "asin", "term", "week", *A.SUMS, "acos", "acr", "clicks_change", "spend_change", "orders_change",
        F.coalesce(found["query_volume"], F.lit(0)).cast("bigint").alias("query_volume"),
        F.coalesce(found["impression_share"], F.lit(0.0)).alias("impression_share"),
        *[F.coalesce(c, F.lit("N/A")).alias(c) for c in AD.TREND_COLUMNS])


def double_counted_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search terms and dates that several funnel lines report, so that every rollup counts their demand more than once.

    ``excess`` is what the lines add beyond the largest of them.  A line that merely landed twice is one line.
    """
    lines = FN.funnel_rows(spark, data_dir, ["query_volume"])
    volume = [F.sum("query_volume").alias("query_volume"), F.max("query_volume").alias("largest_volume")]
    per_file = lines.groupBy("term", "report_date", "file_id").agg(F.count("*").alias("rows"), *volume)
    days = per_file.groupBy("term", "report_date").agg(
        F.sum("rows").alias("rows"), F.count("file_id").alias("files"), volume[0],
        F.max("largest_volume").alias("largest_volume"))
    days = days.where("rows > 1").select(
        "term", "report_date", "rows", "files",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("query_volume", "largest_volume")])
    return days.withColumn("excess", F.col("query_volume") - F.col("largest_volume"))
