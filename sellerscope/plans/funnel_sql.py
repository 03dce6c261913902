"""Independent SQL (DuckDB dialect) for the search funnel jobs, over views named after the landing tables.

Each constant states what one job returns, written independently of the Spark plan; the tests run both and
compare.  Shared pieces (date parsing, the kept rows, the monthly rollup and panel, per-term trend statistics) are
common table expressions that the statements build on.
"""

from __future__ import annotations


def _ymd(text: str, pattern: str, y: int, m: int, d: int) -> str:
    parts = " || '-' || ".join(
        f"lpad(regexp_extract({text}, '{pattern}', {i}), {w}, '0')" for i, w in ((y, 4), (m, 2), (d, 2))
    )
    return f"CASE WHEN regexp_matches({text}, '{pattern}') THEN try_cast({parts} AS DATE) END"


_T = "trim(report_date)"
# Report date text to a date: ISO y-M-d or y/M/d (time ignored), else d/M/y, else M/d/y; anything else null.
PARSED_DATE_SQL = (
    "coalesce("
    + _ymd(_T, r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([ T].*)?$", 1, 2, 3) + ", "
    + _ymd(_T, r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})([ T].*)?$", 1, 2, 3) + ", "
    + _ymd(_T, r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", 3, 2, 1) + ", "
    + _ymd(_T, r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", 3, 1, 2)
    + ")"
)

MEASURES = [
    ("query_volume", "BIGINT"), ("query_score", "DOUBLE"), ("impression_share", "DOUBLE"), ("click_rate", "DOUBLE"),
    ("click_share", "DOUBLE"), ("cart_add_rate", "DOUBLE"), ("cart_add_share", "DOUBLE"),
    ("purchase_count", "BIGINT"), ("purchase_rate", "DOUBLE"), ("purchase_share", "DOUBLE"),
]
_NAMES = ", ".join(m for m, _ in MEASURES)
_SUMS = ", ".join(f"CAST(coalesce(sum({m}), 0) AS {t}) AS {m}" for m, t in MEASURES)
_FILLED = ", ".join(f"CAST(coalesce(r.{m}, 0) AS {t}) AS {m}" for m, t in MEASURES)

# Kept funnel rows: each line once, non-null term, parsable date.
KEPT_ROWS_CTE = f"""
src AS (SELECT DISTINCT ON (file_id, line_no) * FROM search_funnel),
kept AS (
  SELECT file_id, line_no, search_query AS term, {PARSED_DATE_SQL} AS report_date, {_NAMES}
  FROM src
  WHERE search_query IS NOT NULL AND {PARSED_DATE_SQL} IS NOT NULL
)"""

MONTHLY_ROLLUP_CTE = KEPT_ROWS_CTE + f""",
rolled AS (SELECT term, last_day(report_date) AS period, {_SUMS} FROM kept GROUP BY ALL)"""

WEEKLY_ROLLUP_CTE = KEPT_ROWS_CTE + f""",
rolled AS (SELECT term, CAST(date_trunc('week', report_date) AS DATE) AS period, {_SUMS} FROM kept GROUP BY ALL)"""

_GRID = f""",
terms AS (SELECT DISTINCT term FROM rolled),
periods AS (SELECT DISTINCT period FROM rolled),
panel AS (
  SELECT t.term, p.period, {_FILLED}
  FROM terms t CROSS JOIN periods p LEFT JOIN rolled r ON r.term = t.term AND r.period = p.period
)"""

MONTHLY_PANEL_CTE = MONTHLY_ROLLUP_CTE + _GRID
WEEKLY_PANEL_CTE = WEEKLY_ROLLUP_CTE + _GRID

_PANEL_COLUMNS = f"term, period, {_NAMES}"

ROLLUP_MONTHLY_SQL = f"WITH {MONTHLY_ROLLUP_CTE} SELECT {_PANEL_COLUMNS} FROM rolled"
ROLLUP_WEEKLY_SQL = f"WITH {WEEKLY_ROLLUP_CTE} SELECT {_PANEL_COLUMNS} FROM rolled"
FUNNEL_PANEL_MONTHLY_SQL = f"WITH {MONTHLY_PANEL_CTE} SELECT {_PANEL_COLUMNS} FROM panel"
FUNNEL_PANEL_WEEKLY_SQL = f"WITH {WEEKLY_PANEL_CTE} SELECT {_PANEL_COLUMNS} FROM panel"

FUNNEL_PANEL_CALENDAR_SQL = f"""WITH {MONTHLY_ROLLUP_CTE},
terms AS (SELECT DISTINCT term FROM rolled),
bounds AS (SELECT min(report_date) AS lo, max(report_date) AS hi FROM kept),
periods AS (
  SELECT last_day(CAST(m AS DATE)) AS period
  FROM bounds, range(date_trunc('month', lo), date_trunc('month', hi) + INTERVAL 1 DAY, INTERVAL 1 MONTH) AS g(m)
)
SELECT t.term, p.period, {_FILLED}
FROM terms t CROSS JOIN periods p LEFT JOIN rolled r ON r.term = t.term AND r.period = p.period"""

PANEL_SUMMARY_SQL = f"""WITH {MONTHLY_ROLLUP_CTE},
s AS (SELECT count(DISTINCT term) AS terms, min(period) AS first_period, max(period) AS last_period,
             count(DISTINCT period) AS periods FROM rolled)
SELECT CAST(terms * periods AS BIGINT) AS panel_rows, CAST(terms AS BIGINT) AS terms, first_period, last_period,
       CAST(periods AS BIGINT) AS periods, periods = 1 AS single_period
FROM s"""

PERIOD_COVERAGE_SQL = f"""WITH {KEPT_ROWS_CTE},
d AS (SELECT report_date, last_day(report_date) AS period, count(*) AS rows FROM kept GROUP BY ALL)
SELECT report_date, period, CAST(rows AS BIGINT) AS rows,
       CAST(count(*) OVER (PARTITION BY period) AS BIGINT) AS period_dates
FROM d"""

PARSE_REPORT_DATES_SQL = f"""WITH src AS (SELECT DISTINCT ON (file_id, line_no) * FROM search_funnel)
SELECT report_date, {PARSED_DATE_SQL} AS parsed, CAST(count(*) AS BIGINT) AS rows FROM src GROUP BY report_date"""

COMBINE_REPORTS_SQL = """SELECT DISTINCT ON (file_id, line_no) file_id, line_no, report_date, search_query, query_score, query_volume,
  impression_share, click_rate, click_share, cart_add_rate, cart_add_share, purchase_count, purchase_rate, purchase_share
FROM search_funnel"""

# Active periods (volume > 0) of terms with at least two, numbered 0..n-1.
ACTIVE_CTE = MONTHLY_PANEL_CTE + """,
active0 AS (SELECT *, count(*) OVER (PARTITION BY term) AS active_count FROM panel WHERE query_volume > 0),
active AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY term ORDER BY period) - 1 AS INTEGER) AS x
  FROM active0 WHERE active_count >= 2
)"""

ACTIVE_PERIODS_SQL = f"""WITH {ACTIVE_CTE}
SELECT term, period, query_volume, CAST(active_count AS BIGINT) AS active_count FROM active"""

TIME_INDEX_SQL = f"WITH {ACTIVE_CTE} SELECT term, period, x FROM active"

TREND_METRICS = ["query_volume", "impression_share", "click_share", "purchase_share", "purchase_count"]
_LONG = "\n  UNION ALL ".join(
    f"SELECT term, period, x, '{m}' AS metric, CAST({m} AS DOUBLE) AS y FROM active" for m in TREND_METRICS
)

# Least-squares fit, endpoints, change, variation and direction per (term, metric) over active periods.
TRENDS_CTE = ACTIVE_CTE + f""",
long AS (
  {_LONG}
),
fit0 AS (
  SELECT term, metric, CAST(count(*) AS INTEGER) AS n, regr_slope(y, x) AS slope,
         covar_samp(x, y) AS cov_xy, stddev_samp(x) AS sd_x, stddev_samp(y) AS sd_y, avg(y) AS mean_y,
         arg_min(y, x) AS first, arg_max(y, x) AS last
  FROM long GROUP BY term, metric
),
fit AS (
  SELECT term, metric, n, slope,
         CASE WHEN sd_x = 0 OR sd_y = 0 THEN 0.0 ELSE least(power(cov_xy / (sd_x * sd_y), 2), 1.0) END AS r2,
         first, last,
         CASE WHEN first = 0 THEN 0.0 ELSE (last - first) / first * 100 END AS change_pct,
         CASE WHEN mean_y = 0 THEN 0.0 ELSE sd_y / mean_y END AS cv
  FROM fit0
),
trends AS (
  SELECT *,
    CASE WHEN round(cv, 9) > 0.3 THEN 'fluctuating'
         WHEN abs(round(slope, 9)) < 0.01 AND abs(round(change_pct, 9)) < 5 THEN 'flat'
         WHEN round(slope, 9) > 0 THEN 'up'
         WHEN round(slope, 9) < 0 THEN 'down'
         ELSE 'flat' END AS direction
  FROM fit
)"""

LINEAR_TREND_SQL = f"WITH {TRENDS_CTE} SELECT term, metric, n, slope, r2, first, last, change_pct FROM trends"
VOLATILITY_SQL = f"WITH {TRENDS_CTE} SELECT term, metric, cv FROM trends"
TREND_DIRECTION_SQL = f"WITH {TRENDS_CTE} SELECT term, metric, direction FROM trends"

# Directions of each metric as columns, for terms with at least three active periods.
DIRECTIONS_CTE = TRENDS_CTE + """,
dirs AS (
  SELECT term, max(n) AS n,
    max(CASE WHEN metric = 'query_volume' THEN direction END) AS v,
    max(CASE WHEN metric = 'impression_share' THEN direction END) AS i,
    max(CASE WHEN metric = 'click_share' THEN direction END) AS c,
    max(CASE WHEN metric = 'purchase_share' THEN direction END) AS p,
    max(CASE WHEN metric = 'impression_share' THEN cv END) AS i_cv,
    max(CASE WHEN metric = 'click_share' THEN cv END) AS c_cv,
    max(CASE WHEN metric = 'purchase_share' THEN cv END) AS p_cv
  FROM trends GROUP BY term HAVING max(n) >= 3
)"""

FUNNEL_SCENARIO_SQL = f"""WITH {DIRECTIONS_CTE},
s AS (
  SELECT term, CASE
    WHEN i = 'up' AND c = 'up' AND p = 'up' THEN 'Excellent Performance'
    WHEN i IN ('flat', 'down') AND c = 'up' AND p = 'up' THEN 'High Efficiency Gains'
    WHEN i = 'flat' AND c = 'flat' AND p = 'up' THEN 'Conversion Rate Improvement'
    WHEN i = 'up' AND c IN ('flat', 'down') AND p IN ('flat', 'down') THEN 'Low CTR Alert'
    WHEN i = 'up' AND c = 'up' AND p IN ('flat', 'down') THEN 'Conversion Problem'
    WHEN i = 'flat' AND c = 'down' AND p = 'down' THEN 'Declining Engagement'
    WHEN i = 'down' AND c = 'flat' AND p = 'flat' THEN 'Efficiency Maintained'
    WHEN i = 'down' AND c = 'down' AND p = 'down' THEN 'Full Decline Alert'
    WHEN i = 'down' AND c = 'down' AND p IN ('flat', 'up') THEN 'Quality over Quantity'
    WHEN i = 'up' AND c = 'down' AND p = 'up' THEN 'Interesting Pattern'
    WHEN i = 'flat' AND c = 'up' AND p = 'down' THEN 'Conversion Drop'
    WHEN i = 'down' AND c = 'flat' AND p = 'up' THEN 'Optimization Success'
  END AS scenario FROM dirs
)
SELECT term, scenario FROM s WHERE scenario IS NOT NULL"""

MARKET_SCENARIO_SQL = f"""WITH {DIRECTIONS_CTE},
s AS (
  SELECT term, CASE
    WHEN v = 'up' AND i = 'flat' THEN 'Market Growth Opportunity'
    WHEN v = 'down' AND i = 'up' THEN 'Market Share Gain'
    WHEN v = 'down' AND i = 'down' THEN 'Market Decline'
  END AS scenario FROM dirs
)
SELECT term, scenario FROM s WHERE scenario IS NOT NULL"""

VARIABILITY_INSIGHT_SQL = f"""WITH {DIRECTIONS_CTE},
s AS (
  SELECT term, concat_ws(', ',
    CASE WHEN round(i_cv, 9) > 0.3 THEN 'impression_share' END,
    CASE WHEN round(c_cv, 9) > 0.3 THEN 'click_share' END,
    CASE WHEN round(p_cv, 9) > 0.3 THEN 'purchase_share' END) AS fluctuating
  FROM dirs
)
SELECT term, fluctuating FROM s WHERE fluctuating <> ''"""

_PAIRS = [
    ("volume_impression", "query_volume", "impression_share"),
    ("impression_click", "impression_share", "click_share"),
    ("click_purchase", "click_share", "purchase_share"),
    ("volume_purchases", "query_volume", "purchase_count"),
]
_PAIR_ROWS = "\n  UNION ALL ".join(
    f"SELECT term, '{name}' AS pair, CAST(count(*) AS INTEGER) AS n, covar_samp({a}, {b}) AS cov, "
    f"stddev_samp({a}) AS sa, stddev_samp({b}) AS sb FROM active3 GROUP BY term"
    for name, a, b in _PAIRS
)

CORRELATIONS_CTE = MONTHLY_PANEL_CTE + f""",
active3 AS (
  SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY term) AS k FROM panel WHERE query_volume > 0) WHERE k >= 3
),
pairs AS (
  {_PAIR_ROWS}
),
corr AS (SELECT term, pair, n, CASE WHEN sa <> 0 AND sb <> 0 THEN cov / (sa * sb) END AS r FROM pairs)"""

FUNNEL_CORRELATIONS_SQL = f"WITH {CORRELATIONS_CTE} SELECT term, pair, n, r FROM corr"

CORRELATION_STRENGTH_SQL = f"""WITH {CORRELATIONS_CTE},
s AS (
  SELECT term, pair, CASE
    WHEN pair NOT IN ('volume_purchases', 'impression_click', 'click_purchase') OR r IS NULL THEN NULL
    WHEN round(r, 9) > 0.7 THEN 'strong'
    WHEN round(r, 9) < 0.3 THEN 'weak'
    WHEN pair = 'volume_purchases' THEN 'moderate'
  END AS strength FROM corr
)
SELECT term, pair, strength FROM s WHERE strength IS NOT NULL"""

PURCHASE_DELTAS_SQL = f"""WITH {ACTIVE_CTE},
l AS (
  SELECT term, period, lag(period) OVER w AS prev_period, lag(purchase_count) OVER w AS previous,
         purchase_count AS current
  FROM active WINDOW w AS (PARTITION BY term ORDER BY period)
)
SELECT term, period, strftime(prev_period, '%Y-%m-%d') || ' → ' || strftime(period, '%Y-%m-%d') AS label,
       previous, current, current - previous AS change,
       CASE WHEN previous = 0 THEN 0.0 ELSE (current - previous) / previous * 100 END AS change_pct
FROM l WHERE prev_period IS NOT NULL"""

METRIC_DELTAS_SQL = f"""WITH {MONTHLY_PANEL_CTE},
l AS (
  SELECT term, period, lag(period) OVER w AS pp,
         query_volume AS v, lag(query_volume) OVER w AS pv,
         impression_share AS i, lag(impression_share) OVER w AS pi,
         click_share AS c, lag(click_share) OVER w AS pc
  FROM panel WINDOW w AS (PARTITION BY term ORDER BY period)
)
SELECT term, period, strftime(pp, '%Y-%m') || ' → ' || strftime(period, '%Y-%m') AS label,
       v - pv AS vol_change, CASE WHEN pv = 0 THEN 0.0 ELSE (v - pv) / pv * 100 END AS vol_change_pct,
       i - pi AS imp_change, CASE WHEN pi = 0 THEN 0.0 ELSE (i - pi) / pi * 100 END AS imp_change_pct,
       c - pc AS click_change, CASE WHEN pc = 0 THEN 0.0 ELSE (c - pc) / pc * 100 END AS click_change_pct
FROM l WHERE pp IS NOT NULL"""

_ENDS = [("vol", "query_volume"), ("imp", "impression_share"), ("click", "click_share"), ("purch", "purchase_share")]

_ENDPOINTS = """,
e0 AS (
  SELECT term, count(*) AS points, """ + ", ".join(
    f"CAST(arg_min({m}, period) AS DOUBLE) AS {p}_first, CAST(arg_max({m}, period) AS DOUBLE) AS {p}_last"
    for p, m in _ENDS
) + """
  FROM panel GROUP BY term
),
ends AS (
  SELECT term, """ + ", ".join(
    f"{p}_first, {p}_last, CASE WHEN points < 2 OR {p}_first = 0 THEN 0.0 "
    f"ELSE ({p}_last - {p}_first) / {p}_first * 100 END AS {p}_change_pct"
    for p, _ in _ENDS
) + """, CAST(points AS BIGINT) AS points
  FROM e0
),
labels AS (
  SELECT term, points, """ + ", ".join(
    f"CASE WHEN abs({p}_change_pct) < 5 THEN '→ ' WHEN {p}_change_pct > 0 THEN '↑ ' ELSE '↓ ' END "
    f"|| printf('%.1f', round({p}_change_pct, 1)) || '%' AS {p}_trend"
    for p, _ in _ENDS
) + """
  FROM ends
)"""

ENDPOINTS_CTE = MONTHLY_PANEL_CTE + _ENDPOINTS
WEEKLY_ENDPOINTS_CTE = WEEKLY_PANEL_CTE + _ENDPOINTS

ENDPOINT_TRENDS_SQL = f"WITH {ENDPOINTS_CTE} SELECT * FROM ends"
TREND_LABELS_SQL = f"WITH {ENDPOINTS_CTE} SELECT term, vol_trend, imp_trend, click_trend, purch_trend FROM labels"
TERM_NOTES_SQL = f"""WITH {ENDPOINTS_CTE}
SELECT term, concat_ws(' | ', vol_trend, imp_trend, click_trend, purch_trend) AS note FROM labels WHERE points > 0"""

OVERALL_CHANGE_SQL = f"""WITH {MONTHLY_PANEL_CTE},
e AS (
  SELECT term, count(*) AS k, """ + ", ".join(
    f"CAST(arg_min({m}, period) AS DOUBLE) AS {m}_s, CAST(arg_max({m}, period) AS DOUBLE) AS {m}_e"
    for m in ("query_volume", "impression_share", "click_share")
) + """
  FROM panel GROUP BY term HAVING count(*) >= 2
),
l AS (""" + "\n  UNION ALL ".join(
    f"SELECT term, '{m}' AS metric, {m}_s AS start, {m}_e AS \"end\" FROM e"
    for m in ("query_volume", "impression_share", "click_share")
) + """)
SELECT term, metric, start, "end", "end" - start AS change,
       CASE WHEN start = 0 THEN 0.0 ELSE ("end" - start) / start * 100 END AS change_pct
FROM l"""

CHART_SERIES_SQL = f"""WITH {MONTHLY_PANEL_CTE},
charts(chart, metric) AS (VALUES (1, 'query_volume'), (1, 'purchase_share'), (1, 'click_share'),
  (2, 'cart_add_share'), (2, 'click_share'), (3, 'query_volume'), (3, 'impression_share'),
  (4, 'purchase_share'), (4, 'cart_add_share'))
SELECT p.term, CAST(c.chart AS INTEGER) AS chart, p.period, strftime(p.period, '%b %Y') AS label, c.metric,
  CASE c.metric WHEN 'query_volume' THEN CAST(p.query_volume AS DOUBLE) WHEN 'purchase_share' THEN p.purchase_share
    WHEN 'click_share' THEN p.click_share WHEN 'cart_add_share' THEN p.cart_add_share
    WHEN 'impression_share' THEN p.impression_share END AS value
FROM panel p CROSS JOIN charts c"""

WEIGHTED_CTE = MONTHLY_PANEL_CTE + """,
scored AS (
  SELECT term, avg(CAST(query_volume AS DOUBLE)) AS avg_volume,
    sum(CASE WHEN query_score > 0 THEN query_score * month(period) END)
      / sum(CASE WHEN query_score > 0 THEN month(period) END) AS weighted_score
  FROM panel GROUP BY term
),
top AS (
  SELECT CAST(row_number() OVER (ORDER BY weighted_score ASC NULLS LAST, avg_volume DESC, term ASC) AS INTEGER)
         AS rank, term, avg_volume, weighted_score
  FROM scored WHERE avg_volume >= 10000
  QUALIFY rank <= 5
)"""

WEIGHTED_SCORE_SQL = f"WITH {WEIGHTED_CTE} SELECT term, avg_volume, weighted_score FROM scored"
TOP_TERMS_BY_SCORE_SQL = f"WITH {WEIGHTED_CTE} SELECT rank, term, avg_volume, weighted_score FROM top"
TOP_TERM_SERIES_SQL = f"""WITH {WEIGHTED_CTE}
SELECT t.rank, p.term, p.period, p.query_volume, p.impression_share, p.click_share, p.purchase_share,
       p.purchase_count
FROM panel p JOIN top t USING (term)"""

TERM_KPIS_SQL = f"""WITH {MONTHLY_PANEL_CTE}
SELECT term, avg(CAST(query_volume AS DOUBLE)) AS avg_volume, avg(CAST(purchase_count AS DOUBLE)) AS avg_purchases,
       avg(impression_share) AS avg_impression_share, avg(purchase_share) AS avg_purchase_share
FROM panel GROUP BY term"""

TERMS_WITH_HISTORY_SQL = f"""WITH {MONTHLY_PANEL_CTE}
SELECT term, CAST(count(*) AS BIGINT) AS periods FROM panel GROUP BY term HAVING count(*) >= 2"""

LATE_FUNNEL_ROWS_SQL = f"""WITH {KEPT_ROWS_CTE},
files AS (SELECT file_id, modified_at FROM report_files),
newest AS (SELECT file_id, max(report_date) AS newest FROM kept GROUP BY file_id),
marks AS (
  SELECT f.file_id,
         (SELECT max(n.newest) FROM newest n JOIN files g USING (file_id) WHERE g.modified_at < f.modified_at)
           AS watermark
  FROM files f
)
SELECT k.file_id, k.line_no, k.term, k.report_date, m.watermark,
       CAST(date_diff('day', k.report_date, m.watermark) AS INTEGER) AS days_late
FROM kept k JOIN marks m USING (file_id)
WHERE k.report_date < m.watermark"""

FUNNEL_ROLLUP_STREAM_SQL = f"""WITH {KEPT_ROWS_CTE}
SELECT term, CAST(date_trunc('week', report_date) AS DATE) AS period,
       CAST(coalesce(sum(query_volume), 0) AS BIGINT) AS query_volume,
       CAST(coalesce(sum(purchase_count), 0) AS BIGINT) AS purchase_count, CAST(count(*) AS BIGINT) AS rows
FROM kept GROUP BY ALL"""

SQP_INGEST_SQL = f"""WITH {KEPT_ROWS_CTE},
files AS (
  SELECT file_id FROM report_files
  WHERE contains(lower(file_name), 'sqp_brand_view') AND ends_with(lower(file_name), '.csv')
)
SELECT file_id, line_no, report_date, term, query_score, query_volume, impression_share, click_rate, click_share,
       cart_add_rate, cart_add_share, purchase_count, purchase_rate, purchase_share
FROM kept WHERE file_id IN (SELECT file_id FROM files)"""
