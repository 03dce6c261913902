"""Search funnel panels: typed funnel rows, per-period rollups and zero-filled term x period grids.

Plan shape: one shuffle on the line key drops copies, a partial + final aggregate on (term, period) rolls
rows up, and one shuffle on ``term`` (of at most one row per term and period) builds the grid.  The grid
comes out hash-partitioned by ``term``, which is exactly what the per-term windows and statistics downstream
need, so they add no shuffle.  A hot term only ever contributes one row per period past the partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerscope.functions.cleaning import month_end, month_start, parse_report_date, week_start
from sellerscope.sources.tables import once_per_line

# Funnel measures and their types, in panel column order.
COUNT_MEASURES = ["query_volume", "purchase_count"]
MEASURES = [
    ("query_volume", "bigint"),
    ("query_score", "double"),
    ("impression_share", "double"),
    ("click_rate", "double"),
    ("click_share", "double"),
    ("cart_add_rate", "double"),
    ("cart_add_share", "double"),
    ("purchase_count", "bigint"),
    ("purchase_rate", "double"),
    ("purchase_share", "double"),
]
MEASURE_NAMES = [m for m, _ in MEASURES]

FREQUENCIES = {"month": month_end, "week": week_start}


def period_of(freq: str):
    try:
        return FREQUENCIES[freq]
    except KeyError:
        raise ValueError(f"frequency must be one of {sorted(FREQUENCIES)}, not {freq!r}") from None


def funnel_rows(search_funnel: DataFrame, measures: list[str] | None = None, dedupe: bool = True) -> DataFrame:
    """Kept funnel rows: each line once, a parsable date and a non-null term (exact text).

    Columns: file_id, line_no, term, report_date (date) and ``measures`` as landed (None for all ten).  Name those a
    job needs: no others are read or travel through the shuffle that drops copied lines.
    """
    df = search_funnel.select(
        "file_id",
        "line_no",
        F.col("search_query").alias("term"),
        parse_report_date("report_date").alias("report_date"),
        *(MEASURE_NAMES if measures is None else measures),
    ).where(F.col("term").isNotNull() & F.col("report_date").isNotNull())
    return once_per_line(df) if dedupe else df


def rollup(
    rows: DataFrame, freq: str = "month", measures: list[str] | None = None, rate_agg: str = "sum"
) -> DataFrame:
    """Sum ``measures`` (by default all that ``rows`` has) per (term, period); nulls add nothing and an all-null group
    gives 0.

    ``freq`` is ``month`` (period = month end) or ``week`` (period = Monday on or before the date).  Shares,
    rates and scores are summed too, as the panel is defined; ``rate_agg="mean"`` averages them instead (counts
    are always summed), which keeps weekly shares on their 0-100 scale in a monthly rollup.

    Rates are rounded to 9 decimals: a sum of doubles differs in its last digits with the order of the rows, and
    periods with equal rows must stay equal for every later comparison.
    """
    if rate_agg not in ("sum", "mean"):
        raise ValueError(f"rate_agg must be 'sum' or 'mean', not {rate_agg!r}")
    names = measures or [m for m in MEASURE_NAMES if m in rows.columns]
    types = dict(MEASURES)

    def agg(m: str):
        if rate_agg == "mean" and m not in COUNT_MEASURES:
            return F.coalesce(F.round(F.avg(m), 9), F.lit(0.0))
        total = F.sum(m) if types[m] == "bigint" else F.round(F.sum(m), 9)
        return F.coalesce(total, F.lit(0).cast(types[m]))

    return rows.groupBy("term", period_of(freq)("report_date").alias("period")).agg(
        *[agg(m).cast(types[m]).alias(m) for m in names]
    )


def _grid(rolled: DataFrame, periods: DataFrame) -> DataFrame:
    """Every term of ``rolled`` times every period of ``periods`` with its sums, missing as 0.

    Each term's rows (one per period it has) become a small map keyed by period.  The period list is a scalar
    subquery (one sorted array) evaluated once and handed to every task; its size is bounded by the calendar (at
    most 12 month ends or 53 Mondays per year of span), not by the data.  No join is needed.
    """
    names = [c for c in MEASURE_NAMES if c in rolled.columns]
    types = dict(MEASURES)
    period_list = periods.agg(F.sort_array(F.collect_set("period"))).scalar()
    by_term = rolled.groupBy("term").agg(
        F.map_from_entries(F.collect_list(F.struct("period", F.struct(*names)))).alias("values")
    )
    grid = by_term.select("term", "values", F.explode(period_list).alias("period"))
    cell = F.col("values")[F.col("period")]
    return grid.select(
        "term",
        "period",
        *[F.coalesce(cell[m], F.lit(0).cast(types[m])).cast(types[m]).alias(m) for m in names],
    )


def observed_periods(search_funnel: DataFrame, freq: str = "month") -> DataFrame:
    """Periods that hold a kept funnel row, read straight from the landed rows.

    Copies of a line do not change which periods occur, so no dedupe is needed: the scan reads two columns and
    the distinct periods collapse map-side to at most one row per period per task.
    """
    rows = funnel_rows(search_funnel, [], dedupe=False)
    return rows.select(period_of(freq)("report_date").alias("period")).distinct()


def fill_observed_periods(rolled: DataFrame, periods: DataFrame | None = None) -> DataFrame:
    """The complete panel: every term times every period that holds a row of any term, missing as 0.

    ``periods`` lists those periods when it can be had more cheaply than from ``rolled`` (see
    ``observed_periods``).
    """
    return _grid(rolled, periods if periods is not None else rolled.select("period"))


def spanned(rolled: DataFrame, periods: DataFrame | None = None) -> DataFrame:
    """``rolled`` with the first and last period of the whole panel, and their number, in a struct ``span``.

    The panel rows that a rollup lacks are all zero, so the ends and means of a term's panel follow from its rollup and these
    three values, and the grid is not built.  ``periods`` is as for ``fill_observed_periods``.
    """
    periods = periods if periods is not None else rolled
    ends = F.struct(F.min("period").alias("first"), F.max("period").alias("last"), F.count_distinct("period").alias("n"))
    return rolled.withColumn("span", periods.agg(ends).scalar())


def at_end(measure: str, end: str) -> Column:
    """Aggregate: a term's value in the ``first`` or ``last`` period of the panel, from ``spanned`` rows."""
    return F.coalesce(F.max(F.when(F.col("period") == F.col(f"span.{end}"), F.col(measure).cast("double"))), F.lit(0.0))


def panel_mean(measure: str) -> Column:
    """Aggregate: a term's mean over all periods of the panel, from ``spanned`` rows."""
    return F.sum(F.col(measure).cast("double")) / F.first("span.n")


def fill_calendar(rolled: DataFrame, freq: str = "month", periods: DataFrame | None = None) -> DataFrame:
    """The complete panel over every calendar period from the earliest to the latest period, gaps included.

    ``periods`` (see ``observed_periods``) gives the bounds more cheaply than ``rolled`` when available.
    """
    source = periods if periods is not None else rolled
    bounds = source.agg(F.min("period").alias("lo"), F.max("period").alias("hi"))
    if freq == "month":
        starts = F.sequence(month_start("lo"), month_start("hi"), F.expr("INTERVAL 1 MONTH"))
        periods = bounds.select(F.explode(starts).alias("start")).select(month_end("start").alias("period"))
    else:
        periods = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("period"))
    return _grid(rolled, periods)


def funnel_panel(search_funnel: DataFrame, freq: str = "month", calendar: bool = False) -> DataFrame:
    """Raw funnel report rows to the complete zero-filled panel (term, period, ten measures)."""
    rolled = rollup(funnel_rows(search_funnel), freq)
    if calendar:
        return fill_calendar(rolled, freq, observed_periods(search_funnel, freq))
    return fill_observed_periods(rolled, observed_periods(search_funnel, freq))


def term_series(panel: DataFrame, terms: list[str]) -> DataFrame:
    """The panel rows of the chosen terms (exact text), in term and period order."""
    return panel.where(F.col("term").isin(terms)).orderBy("term", "period")


def panel_summary(rolled: DataFrame) -> DataFrame:
    """One row describing the panel that ``fill_observed_periods(rolled)`` builds, without building it.

    panel_rows = terms x periods; empty input gives zero counts, null dates and ``single_period`` false.
    """
    stats = rolled.agg(
        F.count_distinct("term").alias("terms"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.count_distinct("period").alias("periods"),
    )
    return stats.select(
        (F.col("terms") * F.col("periods")).alias("panel_rows"),
        "terms",
        "first_period",
        "last_period",
        "periods",
        (F.col("periods") == 1).alias("single_period"),
    )


def period_coverage(rows: DataFrame) -> DataFrame:
    """Per distinct kept date: its month end, kept rows on that date and distinct dates in that month."""
    per_date = rows.groupBy("report_date").agg(F.count(F.lit(1)).alias("rows"))
    per_date = per_date.select("report_date", month_end("report_date").alias("period"), "rows")
    dates = per_date.groupBy("period").agg(F.count(F.lit(1)).alias("period_dates"))
    return per_date.join(dates, "period").select("report_date", "period", "rows", "period_dates")
