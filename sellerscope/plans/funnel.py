"""Search funnel jobs: rollups, zero-filled panels, trends, insights, rankings and chart tables.

Each job takes a Spark session and the folder holding the landing tables and returns a DataFrame.  All of them
start from the same plan: funnel rows once per line, dates parsed, rolled up per term and month end, and
filled to every term times every observed month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerscope.functions import rules
from sellerscope.functions.cleaning import parse_report_date
from sellerscope.operators import panel as P
from sellerscope.operators import trends as T
from sellerscope.operators.ranking import number_rows
from sellerscope.session import run_dir
from sellerscope.sources.sinks import write_table
from sellerscope.sources.tables import REPORT_COLUMNS, once_per_line, read_raw

MAX_TOP_K = 20


def funnel_rows(spark: SparkSession, data_dir: str, measures: list[str] | None = None) -> DataFrame:
    """Kept funnel rows (each line once, parsable date, non-null term) with the named measures."""
    return P.funnel_rows(read_raw(spark, data_dir, "search_funnel"), measures)


def term_panel(
    spark: SparkSession, data_dir: str, measures: list[str] | None = None, freq: str = "month"
) -> DataFrame:
    """The zero-filled panel every trend job reads, by ``month`` or ``week``, with the measures it needs."""
    raw = read_raw(spark, data_dir, "search_funnel")
    return P.fill_observed_periods(P.rollup(P.funnel_rows(raw, measures), freq), P.observed_periods(raw, freq))


def term_sums(
    spark: SparkSession, data_dir: str, measures: list[str] | None = None, freq: str = "month"
) -> DataFrame:
    """The rows of the panel that are not all zero, with its span: enough for trends, ends and means of each term."""
    raw = read_raw(spark, data_dir, "search_funnel")
    return P.spanned(P.rollup(P.funnel_rows(raw, measures), freq), P.observed_periods(raw, freq))


# --- rollups and panels ---------------------------------------------------------------------------------

def rollup_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every funnel measure summed per term and month end (shares, rates and scores summed too)."""
    return P.rollup(funnel_rows(spark, data_dir), "month")


def rollup_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every funnel measure summed per term and week starting Monday."""
    return P.rollup(funnel_rows(spark, data_dir), "week")


def funnel_panel_monthly(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The complete monthly panel, written as a table partitioned by period and returned from it."""
    path = out_dir or run_dir(spark, "funnel_panel_monthly")
    return write_table(term_panel(spark, data_dir), f"{path}/panel", ["period"])


def funnel_panel_weekly(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The complete weekly panel (Monday periods), written partitioned by period and returned from it."""
    path = out_dir or run_dir(spark, "funnel_panel_weekly")
    return write_table(term_panel(spark, data_dir, freq="week"), f"{path}/panel", ["period"])


def funnel_panel_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly panel over every calendar month from the first to the last report date."""
    raw = read_raw(spark, data_dir, "search_funnel")
    return P.fill_calendar(P.rollup(P.funnel_rows(raw), "month"), "month", P.observed_periods(raw, "month"))


def panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: panel rows, terms, first and last month, month count and single-month flag."""
    return P.panel_summary(P.rollup(funnel_rows(spark, data_dir, ["query_volume"]), "month"))


def period_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct kept report dates with their month end, row counts and dates per month."""
    return P.period_coverage(funnel_rows(spark, data_dir, []))


def parse_report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct report date text (null included) with its parsed date and row count."""
    rows = once_per_line(read_raw(spark, data_dir, "search_funnel").select("file_id", "line_no", "report_date"))
    counted = rows.groupBy("report_date").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("report_date", parse_report_date("report_date").alias("parsed"), "rows")


def combine_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The union of all funnel files by column name, each (file_id, line_no) once, other repeats kept."""
    return once_per_line(read_raw(spark, data_dir, "search_funnel").select(*REPORT_COLUMNS["search_funnel"]))


# --- trend statistics -----------------------------------------------------------------------------------

def active_periods(spark: SparkSession, data_dir: str, freq: str = "month") -> DataFrame:
    """Active (volume > 0) periods of terms with at least two of them."""
    active = T.active_periods(term_sums(spark, data_dir, ["query_volume"], freq), 2)
    return active.select("term", "period", "query_volume", F.col("active_count").cast("bigint"))


def time_index(spark: SparkSession, data_dir: str, freq: str = "month") -> DataFrame:
    """Active periods numbered 0..n-1 per term, calendar gaps collapsed."""
    return T.active_periods(term_sums(spark, data_dir, ["query_volume"], freq), 2).select("term", "period", "x")


def term_fits(spark: SparkSession, data_dir: str, freq: str = "month") -> DataFrame:
    """Per term: the fitted line of each trend metric and the correlations between funnel stages."""
    return T.term_fits(term_sums(spark, data_dir, T.TREND_METRICS, freq))


def linear_trend(spark: SparkSession, data_dir: str, freq: str = "month") -> DataFrame:
    """Least-squares slope, r2, endpoints and percent change of five metrics per term."""
    return T.term_trends(term_fits(spark, data_dir, freq)).select(
        "term", "metric", "n", "slope", "r2", "first", "last", "change_pct")


def volatility(spark: SparkSession, data_dir: str, freq: str = "month") -> DataFrame:
    """Coefficient of variation of five metrics per term over its active periods."""
    return T.term_trends(term_fits(spark, data_dir, freq)).select("term", "metric", "cv")


def trend_direction(spark: SparkSession, data_dir: str, freq: str = "month") -> DataFrame:
    """Up, down, flat or fluctuating per term and metric."""
    return T.term_trends(term_fits(spark, data_dir, freq)).select("term", "metric", "direction")


def trend_p_values(spark: SparkSession, data_dir: str, freq: str = "month") -> DataFrame:
    """Two-sided p-value of each fitted slope."""
    return T.term_trends(term_fits(spark, data_dir, freq)).select("term", "metric", "n", "p_value")


def funnel_correlations(spark: SparkSession, data_dir: str, freq: str = "month") -> DataFrame:
    """Pearson r of four funnel-stage pairs per term with at least three active periods."""
    return T.funnel_correlations(term_fits(spark, data_dir, freq))


def correlation_strength(spark: SparkSession, data_dir: str, freq: str = "month") -> DataFrame:
    """Strong, moderate or weak labels of the funnel-stage correlations."""
    return T.correlation_strengths(funnel_correlations(spark, data_dir, freq))


def purchase_deltas(spark: SparkSession, data_dir: str, freq: str = "month") -> DataFrame:
    """Change in purchases between consecutive active periods."""
    return T.purchase_deltas(term_sums(spark, data_dir, ["query_volume", "purchase_count"], freq))


ENDPOINT_MEASURES = [m for _, m in T.ENDPOINT_METRICS]


def metric_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of volume, impression share and click share."""
    return T.metric_deltas(term_panel(spark, data_dir, ENDPOINT_MEASURES[:3]))


def endpoint_trends(spark: SparkSession, data_dir: str, freq: str = "month") -> DataFrame:
    """First, last and percent change of volume and three shares over each term's panel."""
    return T.endpoint_trends(term_sums(spark, data_dir, ENDPOINT_MEASURES, freq))


def trend_labels(spark: SparkSession, data_dir: str, freq: str = "month") -> DataFrame:
    """Arrow-and-percent labels of the endpoint changes."""
    return T.trend_labels(endpoint_trends(spark, data_dir, freq)).drop("points")


def term_notes(spark: SparkSession, data_dir: str, freq: str = "month") -> DataFrame:
    """One note per term: its four trend labels joined by ' | '."""
    labels = T.trend_labels(endpoint_trends(spark, data_dir, freq)).where(F.col("points") > 0)
    note = F.concat_ws(" | ", "vol_trend", "imp_trend", "click_trend", "purch_trend")
    return labels.select("term", note.alias("note"))


def overall_change(spark: SparkSession, data_dir: str, freq: str = "month") -> DataFrame:
    """Start, end and change of volume, impression and click share per term."""
    return T.overall_change(term_sums(spark, data_dir, ENDPOINT_MEASURES[:3], freq))


def term_briefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A plain-text brief per term with history, ready as batch input to a language model."""
    return T.term_briefs(term_panel(spark, data_dir, ENDPOINT_MEASURES[:3]))


# --- insights --------------------------------------------------------------------------------------------

# Metrics in the order of the insight feed, with their position in it and their title.
INSIGHT_METRICS = [
    (1, "query_volume", "Search volume"),
    (2, "impression_share", "Impression share"),
    (3, "click_share", "Click share"),
    (4, "purchase_share", "Purchase share"),
    (11, "purchase_count", "Total purchases"),
]
CORRELATION_SEQ = [(8, "volume_purchases"), (9, "impression_click"), (10, "click_purchase")]
# Active periods from which scenarios and correlations are stated.
MIN_SCENARIO_PERIODS = 3


def metric_insights(spark: SparkSession, data_dir: str, freq: str = "month") -> DataFrame:
    """Volume insight always, and one per share or purchase metric that moves up or down."""
    insights = F.array_compact(F.array(*[_metric_insight(*m) for m in INSIGHT_METRICS]))
    fits = term_fits(spark, data_dir, freq).where(F.col("n") >= 2)
    return fits.select("term", F.explode(insights).alias("i")).select(
        "term", "i.seq", "i.metric", "i.direction", "i.change_pct", "i.message")


def _metric_insight(seq: int, metric: str, title: str) -> Column:
    """The insight on one metric as a struct; null for a share or purchase metric that does not move."""
    direction, change = F.col(f"{metric}.direction"), F.col(f"{metric}.change_pct")
    message = F.format_string(
        "%s is %s over %d active periods (%+.1f%% from first to last).", F.lit(title), direction, F.col("n"), change)
    insight = F.struct(
        F.lit(seq).alias("seq"), F.lit(metric).alias("metric"), direction.alias("direction"), change.alias("change_pct"),
        message.alias("message"))
    return insight if metric == "query_volume" else F.when(direction.isin("up", "down"), insight)


def funnel_scenario_of_fits() -> Column:
    """Funnel scenario of a ``term_fits`` row; null with too few active periods or no named scenario."""
    scenario = rules.funnel_scenario("impression_share.direction", "click_share.direction", "purchase_share.direction")
    return F.when(F.col("n") >= MIN_SCENARIO_PERIODS, scenario)


def market_scenario_of_fits() -> Column:
    """Market scenario of a ``term_fits`` row; null with too few active periods or no named scenario."""
    scenario = rules.market_scenario("query_volume.direction", "impression_share.direction")
    return F.when(F.col("n") >= MIN_SCENARIO_PERIODS, scenario)


def _fluctuating_shares() -> Column:
    """Names of the funnel shares that fluctuate; null when none does or there are too few active periods."""
    names = ["impression_share", "click_share", "purchase_share"]
    flags = [(n, F.round(F.col(f"{n}.cv"), rules.STAT_DECIMALS) > rules.CV_FLUCTUATING) for n in names]
    text = rules.joined_names(flags, True)
    return F.when((F.col("n") >= MIN_SCENARIO_PERIODS) & (text != ""), text)


def funnel_scenario(spark: SparkSession, data_dir: str, freq: str = "month") -> DataFrame:
    """Named funnel scenario from impression, click and purchase share directions."""
    named = term_fits(spark, data_dir, freq).select("term", funnel_scenario_of_fits().alias("scenario"))
    return named.where(F.col("scenario").isNotNull())


def variability_insight(spark: SparkSession, data_dir: str, freq: str = "month") -> DataFrame:
    """Which funnel shares fluctuate (cv > 0.3) per term with at least three active periods."""
    named = term_fits(spark, data_dir, freq).select("term", _fluctuating_shares().alias("fluctuating"))
    return named.where(F.col("fluctuating").isNotNull())


def market_scenario(spark: SparkSession, data_dir: str, freq: str = "month") -> DataFrame:
    """Search volume direction against impression share direction."""
    named = term_fits(spark, data_dir, freq).select("term", market_scenario_of_fits().alias("scenario"))
    return named.where(F.col("scenario").isNotNull())


def term_trend_insights(spark: SparkSession, data_dir: str, freq: str = "month") -> DataFrame:
    """The ordered insight feed per term: metric trends, funnel scenario, variability, market scenario and
    correlation strengths, with the term's number of active periods."""
    return insights_from_fits(term_fits(spark, data_dir, freq))


def insights_from_fits(fits: DataFrame) -> DataFrame:
    """The insight feed (see ``term_trend_insights``).  All insights of a term come from its one row of fits, so the
    panel is read and aggregated once."""
    def entry(seq: int, code: str, value: Column, message: Column) -> Column:
        fields = F.struct(F.lit(seq).alias("seq"), F.lit(code).alias("code"), value.alias("value"), message.alias("message"))
        return F.when(value.isNotNull(), fields)

    entries = []
    for seq, metric, title in INSIGHT_METRICS:
        insight = _metric_insight(seq, metric, title)
        entries.append(entry(seq, f"trend_{metric}", insight["direction"], insight["message"]))
    for seq, code, value, text in [
        (5, "funnel_scenario", funnel_scenario_of_fits(), "Funnel scenario: %s."),
        (6, "variability", _fluctuating_shares(), "Fluctuating shares: %s."),
        (7, "market_scenario", market_scenario_of_fits(), "Market: %s."),
    ]:
        entries.append(entry(seq, code, value, F.format_string(text, value)))
    for seq, pair in CORRELATION_SEQ:
        strength = F.when(F.col("n") >= MIN_SCENARIO_PERIODS, rules.correlation_strength(F.lit(pair), f"{pair}_r"))
        entries.append(entry(seq, f"correlation_{pair}", strength, F.format_string(f"Correlation {pair} is %s.", strength)))
    feed = fits.where(F.col("n") >= 2).select("term", "n", F.explode(F.array_compact(F.array(*entries))).alias("i"))
    return feed.select("term", "i.seq", "i.code", "i.value", "i.message", F.col("n").alias("active_periods"))


# --- charts and rankings ---------------------------------------------------------------------------------

CHARTS = [
    (1, "query_volume"), (1, "purchase_share"), (1, "click_share"),
    (2, "cart_add_share"), (2, "click_share"),
    (3, "query_volume"), (3, "impression_share"),
    (4, "purchase_share"), (4, "cart_add_share"),
]


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long chart table: nine (chart, metric) rows per panel term and period, labelled 'MMM yyyy'."""
    panel = term_panel(spark, data_dir, list(dict.fromkeys(m for _, m in CHARTS)))
    points = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("chart"), F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                for c, m in CHARTS
            ]
        )
    )
    return panel.select("term", "period", points.alias("p")).select(
        "term", "p.chart", "period", F.date_format("period", "MMM yyyy").alias("label"), "p.metric", "p.value"
    )


def score_aggregates() -> list[Column]:
    """Mean volume and month-weighted mean query score (unranked periods left out) of a term's panel, from
    ``spanned`` rows."""
    month, scored = F.month("period"), F.col("query_score") > 0
    return [
        P.panel_mean("query_volume").alias("avg_volume"),
        F.try_divide(
            F.sum(F.when(scored, F.col("query_score") * month)), F.sum(F.when(scored, month)).cast("double")
        ).alias("weighted_score"),
    ]


SCORE_MEASURES = ["query_volume", "query_score"]
# Best score first; terms without a score last.
SCORE_ORDER = [("weighted_score", F.asc_nulls_last), ("avg_volume", F.desc), ("term", F.asc)]
MIN_AVG_VOLUME = 10000.0


def weighted_score(spark: SparkSession, data_dir: str, freq: str = "month") -> DataFrame:
    """Mean volume and month-weighted average query score per term."""
    return scores_from_panel(term_sums(spark, data_dir, SCORE_MEASURES, freq))


def scores_from_panel(rolled: DataFrame) -> DataFrame:
    return rolled.groupBy("term").agg(*score_aggregates())


def term_kpis(spark: SparkSession, data_dir: str, freq: str = "month") -> DataFrame:
    """Means of volume, purchases, impression share and purchase share over each term's filled panel."""
    measures = ["query_volume", "purchase_count", "impression_share", "purchase_share"]
    return kpis_from_panel(term_sums(spark, data_dir, measures, freq))


def kpis_from_panel(rolled: DataFrame) -> DataFrame:
    return rolled.groupBy("term").agg(
        P.panel_mean("query_volume").alias("avg_volume"),
        P.panel_mean("purchase_count").alias("avg_purchases"),
        P.panel_mean("impression_share").alias("avg_impression_share"),
        P.panel_mean("purchase_share").alias("avg_purchase_share"),
    )


def top_terms_from_panel(rolled: DataFrame, min_avg_volume: float = MIN_AVG_VOLUME, k: int = 5) -> DataFrame:
    """The top k terms of ``spanned`` rows (see ``top_terms_by_score``)."""
    if not 1 <= k <= MAX_TOP_K:
        raise ValueError(f"k must be between 1 and {MAX_TOP_K}")
    order = [by(name) for name, by in SCORE_ORDER]
    top = scores_from_panel(rolled).where(F.col("avg_volume") >= min_avg_volume).orderBy(*order).limit(k)
    # At most k (<= 20) rows reach this window.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "term", "avg_volume",
                      "weighted_score")


def top_terms_by_score(
    spark: SparkSession, data_dir: str, min_avg_volume: float = MIN_AVG_VOLUME, k: int = 5, freq: str = "month"
) -> DataFrame:
    """The top k terms by month-weighted score (ascending) among terms with enough mean volume."""
    return top_terms_from_panel(term_sums(spark, data_dir, SCORE_MEASURES, freq), min_avg_volume, k)


SERIES_MEASURES = ["query_volume", "impression_share", "click_share", "purchase_share", "purchase_count"]


def series_from_panel(panel: DataFrame, min_avg_volume: float = MIN_AVG_VOLUME, k: int = 5) -> DataFrame:
    """All periods of the top k terms of a built panel."""
    top = top_terms_from_panel(P.spanned(panel), min_avg_volume, k).select("rank", "term")
    # The top list holds at most 20 rows, so broadcasting it is safe.
    return panel.join(F.broadcast(top), "term").select("rank", "term", "period", *SERIES_MEASURES)


def top_term_series(
    spark: SparkSession, data_dir: str, min_avg_volume: float = MIN_AVG_VOLUME, k: int = 5, freq: str = "month"
) -> DataFrame:
    """Full series of each top-k term, by rank then period."""
    return series_from_panel(term_panel(spark, data_dir, [*SERIES_MEASURES, "query_score"], freq), min_avg_volume, k)


def terms_with_history(spark: SparkSession, data_dir: str, freq: str = "month") -> DataFrame:
    """Terms with at least two panel periods, with their period count."""
    return term_sums(spark, data_dir, ["query_volume"], freq).where("span.n >= 2").select("term", F.col("span.n").alias("periods")).distinct()


def weekly_term_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per term of the weekly panel: directions and changes of five metrics, scenarios, correlations, scores and
    the position by score among terms with enough mean volume."""
    panel = term_sums(spark, data_dir, [*T.TREND_METRICS, "query_score"], "week")
    fits = T.term_fits(panel, score_aggregates())
    prefixes = zip(["vol", "imp", "click", "purch", "purchases"], T.TREND_METRICS)
    trends = [F.col(f"{m}.{field}").alias(f"{prefix}_{field}") for prefix, m in prefixes for field in ("direction", "change_pct")]
    pairs = ["volume_impression", "impression_click", "click_purchase", "volume_purchases"]
    terms = fits.select(
        "term", F.col("n").cast("bigint").alias("active_weeks"), *trends,
        funnel_scenario_of_fits().alias("scenario"), market_scenario_of_fits().alias("market"),
        *[F.when(F.col("n") >= MIN_SCENARIO_PERIODS, F.col(f"{p}_r")).alias(f"{p}_r") for p in pairs],
        "avg_volume", "weighted_score",
    )
    ranked = F.col("avg_volume") >= MIN_AVG_VOLUME
    numbered = number_rows(terms.withColumn("ranked", ranked), ["ranked"], [by(name) for name, by in SCORE_ORDER])
    return numbered.select(*terms.columns, F.when(F.col("ranked"), F.col("position")).cast("bigint").alias("position"))


# --- arrival and sketches --------------------------------------------------------------------------------

def late_funnel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel rows dated before the newest date already seen in files that arrived earlier.

    A file's watermark is the largest kept date among rows of files with strictly earlier ``modified_at``.
    Equivalently, it is the largest date first seen before the file arrived.  The first arrival of each distinct
    date is a small table bounded by the calendar (one row per day of the report span), gathered into one
    sorted array by a scalar subquery; each file then finds its watermark in that array, and rows join their
    file.  No step orders all files or rows in one task.
    """
    raw = read_raw(spark, data_dir, "search_funnel")
    rows = P.funnel_rows(raw, [])
    files = read_raw(spark, data_dir, "report_files").select("file_id", F.col("modified_at").alias("arrival"))
    # Which dates a file holds does not depend on copied lines, so this side reads the rows without the dedupe.
    dated = P.funnel_rows(raw, [], dedupe=False).select("file_id", "report_date").distinct().join(files, "file_id")
    first_seen = dated.groupBy("report_date").agg(F.min("arrival").alias("first_seen"))
    steps = first_seen.agg(F.sort_array(F.collect_list(F.struct("first_seen", "report_date")))).scalar()
    marks = files.select("file_id", "arrival", steps.alias("steps")).select(
        "file_id",
        F.array_max(F.transform(
            F.filter("steps", lambda s: s["first_seen"] < F.col("arrival")), lambda s: s["report_date"]
        )).alias("watermark"),
    )
    late = rows.join(marks, "file_id").where(F.col("report_date") < F.col("watermark"))
    return late.select(
        "file_id", "line_no", "term", "report_date", "watermark",
        F.datediff("watermark", "report_date").alias("days_late"),
    )


QUANTILE_ACCURACY = 10000


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of term volume per month, with the exact term count.

    ``percentile_approx`` keeps a bounded sketch per task; its rank error is at most 1 / 10000 of the terms.
    """
    rolled = P.rollup(funnel_rows(spark, data_dir, ["query_volume"]), "month")
    q = F.percentile_approx("query_volume", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    stats = rolled.groupBy("period").agg(F.count(F.lit(1)).alias("terms"), q.alias("q"))
    return stats.select("period", "terms", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
