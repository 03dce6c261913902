"""Independent SQL (DuckDB dialect) for the advertising jobs, over views named after the landing tables.

Each constant states what one job returns, written independently of the Spark plan; the tests run both and
compare.  The shared pieces are common table expressions: cleaned Sponsored Products rows, the ASIN bridge, the
(asin, term) rollup, baselines, first top search terms rows and mean funnel volumes.
"""

from __future__ import annotations

from sellerscope.functions.rules import ACTIONS
from sellerscope.plans.funnel_sql import ENDPOINTS_CTE, KEPT_ROWS_CTE

_PLAIN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def clean_number_sql(column: str, kind: str = "DOUBLE", symbols: str = "$%") -> str:
    """Text with every $ and % removed, as a number when the rest is a plain decimal, else null."""
    text = column
    for s in symbols:
        text = f"replace({text}, '{s}', '')"
    return f"CASE WHEN regexp_matches({text}, '{_PLAIN}') THEN CAST({text} AS {kind}) END"


MONEY = "DECIMAL(18,2)"

SP_ROWS_CTE = f"""
sp AS (
  SELECT DISTINCT ON (file_id, line_no) file_id, line_no, campaign_name, customer_search_term AS term,
         CAST(impression_rank AS DOUBLE) AS rank, {clean_number_sql('impression_share')} AS share,
         impressions, clicks, {clean_number_sql('spend', MONEY)} AS spend, orders_7d AS orders,
         {clean_number_sql('sales_7d', MONEY)} AS sales
  FROM sp_search_terms WHERE customer_search_term IS NOT NULL
),
bridge AS (
  SELECT DISTINCT advertised_asin AS asin, campaign_name FROM advertised_products
  WHERE advertised_asin IS NOT NULL AND campaign_name IS NOT NULL
),
scoped AS (SELECT b.asin, sp.* FROM sp JOIN bridge b USING (campaign_name))"""

ROLLUP_CTE = SP_ROWS_CTE + f""",
rollup AS (
  SELECT asin, term, avg(rank) AS rank, avg(share) AS share,
         CAST(coalesce(sum(impressions), 0) AS BIGINT) AS impressions,
         CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
         CAST(coalesce(sum(spend), 0) AS {MONEY}) AS spend,
         CAST(coalesce(sum(orders), 0) AS BIGINT) AS orders,
         CAST(coalesce(sum(sales), 0) AS {MONEY}) AS sales
  FROM scoped GROUP BY asin, term
),
baselines AS (
  SELECT child_asin AS asin, {clean_number_sql('unit_session_percentage', 'DOUBLE', '%')} AS baseline
  FROM business_report WHERE child_asin IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY child_asin ORDER BY file_id, line_no) = 1
)"""


def round_half_up_sql(expr: str, digits: int) -> str:
    """Round half up on the shortest decimal text of a double, as Spark's ``round`` does."""
    exact = f"round(try_cast(CAST({expr} AS VARCHAR) AS DECIMAL(38,18)), {digits})"
    return f"coalesce(CAST({exact} AS DOUBLE), round({expr}, {digits}))"


def _div(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) = 0 THEN NULL ELSE ({num}) / ({den}) END"


_AVAILABLE = _div("CAST(impressions AS DOUBLE)", "share / 100")

RATIOS_CTE = ROLLUP_CTE + f""",
normalized AS (
  SELECT *, share * CASE WHEN max(share) OVER (PARTITION BY asin) <= 1 THEN 100.0 ELSE 1.0 END AS share_pct
  FROM rollup
),
ratios AS (
  SELECT asin, term, rank, share_pct AS share, impressions, clicks, spend, orders, sales, available,
         {_div('clicks * 100.0', 'available')} AS ctr,
         {_div('CAST(spend AS DOUBLE) * 100.0', 'CAST(sales AS DOUBLE)')} AS acos,
         {_div('orders * 100.0', 'CAST(clicks AS DOUBLE)')} AS acr
  FROM (SELECT *, {_AVAILABLE.replace('share', 'share_pct')} AS available FROM normalized)
)"""

_CATEGORY = """CASE WHEN acr IS NULL OR baseline IS NULL THEN 'Insufficient Data'
    WHEN acr >= baseline AND rank <= 2 THEN 'High Performing - Top Rank'
    WHEN acr >= baseline THEN 'High Performing - Improve Impression Share'
    WHEN acr >= 0.75 * baseline THEN 'Promising - Scale Impression Share'
    ELSE 'Gray Zone - Expensive to Scale' END"""

_ACTION = "CASE category " + " ".join(
    f"WHEN '{c}' THEN '{a.replace(chr(39), chr(39) * 2)}'" for c, a in ACTIONS.items()
) + " END"

CLASSIFIED_CTE = ROLLUP_CTE + f""",
c0 AS (
  SELECT r.*, {_div('r.orders * 100.0', 'CAST(r.clicks AS DOUBLE)')} AS acr, b.baseline
  FROM rollup r LEFT JOIN baselines b USING (asin)
),
classified AS (SELECT *, {round_half_up_sql('acr - baseline', 2)} AS delta, {_CATEGORY} AS category FROM c0)"""

SCOPE_TO_ASIN_SQL = f"WITH {SP_ROWS_CTE} SELECT asin, file_id, line_no, campaign_name, term FROM scoped"
TERM_ROLLUP_SQL = f"WITH {ROLLUP_CTE} SELECT asin, term, rank, share, impressions, clicks, spend, orders, sales FROM rollup"
NORMALIZE_SHARE_SQL = f"WITH {RATIOS_CTE} SELECT asin, term, share, share_pct FROM normalized"
AD_RATIOS_SQL = f"WITH {RATIOS_CTE} SELECT asin, term, share, available, ctr, acos, acr FROM ratios"

ATTACH_BASELINE_SQL = f"""WITH {ROLLUP_CTE},
asins AS (SELECT DISTINCT advertised_asin AS asin FROM advertised_products WHERE advertised_asin IS NOT NULL)
SELECT a.asin, b.baseline FROM asins a LEFT JOIN baselines b USING (asin)"""

BASELINE_DELTA_SQL = f"WITH {CLASSIFIED_CTE} SELECT asin, term, acr, baseline, delta FROM classified"
CATEGORIZE_TERMS_SQL = f"WITH {CLASSIFIED_CTE} SELECT asin, term, rank, acr, baseline, category FROM classified"
RECOMMEND_SQL = f"WITH {CLASSIFIED_CTE} SELECT asin, term, category, {_ACTION} AS action FROM classified"

SPLIT_BY_ORDERS_SQL = f"""WITH {ROLLUP_CTE}
SELECT asin, term, orders, CASE WHEN orders >= 3 THEN 'at_least_3' ELSE 'under_3' END AS tier FROM rollup"""

PRODUCT_TERM_REPORT_SQL = f"""WITH {RATIOS_CTE}
SELECT r.asin, r.term, r.rank, r.share, r.impressions, r.clicks, r.ctr, r.orders, r.acos, r.acr, b.baseline,
       {round_half_up_sql('r.acr - b.baseline', 2)} AS delta
FROM ratios r LEFT JOIN baselines b USING (asin)"""

ASIN_PORTFOLIO_SUMMARY_SQL = f"""WITH {ROLLUP_CTE},
a AS (
  SELECT asin, count(*) AS terms, sum(impressions) AS impressions, sum(clicks) AS clicks, sum(spend) AS spend,
         sum(orders) AS orders, sum(sales) AS sales
  FROM rollup GROUP BY asin
)
SELECT a.asin, CAST(terms AS BIGINT) AS terms, CAST(impressions AS BIGINT) AS impressions,
       CAST(clicks AS BIGINT) AS clicks, CAST(spend AS {MONEY}) AS spend, CAST(orders AS BIGINT) AS orders,
       CAST(sales AS {MONEY}) AS sales,
       {_div('CAST(spend AS DOUBLE) * 100.0', 'CAST(sales AS DOUBLE)')} AS acos,
       {_div('orders * 100.0', 'CAST(clicks AS DOUBLE)')} AS acr, b.baseline
FROM a LEFT JOIN baselines b USING (asin)"""

_SB_ROWS = f"""
sb AS (
  SELECT DISTINCT ON (file_id, line_no) file_id, line_no, customer_search_term AS term, match_type,
         CAST(impression_rank AS DOUBLE) AS rank, {clean_number_sql('impression_share')} AS share,
         impressions, clicks, {clean_number_sql('spend', MONEY)} AS spend,
         CASE WHEN orders_14d IS NOT NULL THEN orders_14d ELSE orders_7d END AS orders,
         CASE WHEN orders_14d IS NOT NULL THEN {clean_number_sql('sales_14d', MONEY)}
              ELSE {clean_number_sql('sales_7d', MONEY)} END AS sales
  FROM sb_search_terms WHERE customer_search_term IS NOT NULL
)"""

BRAND_TERM_REPORT_SQL = f"""WITH {_SB_ROWS},
r AS (
  SELECT term, avg(rank) AS rank, avg(share) AS share, CAST(coalesce(sum(impressions), 0) AS BIGINT) AS impressions,
         CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks, coalesce(sum(spend), 0) AS spend,
         CAST(coalesce(sum(orders), 0) AS BIGINT) AS orders, coalesce(sum(sales), 0) AS sales
  FROM sb GROUP BY term
),
n AS (SELECT *, share * CASE WHEN max(share) OVER () <= 1 THEN 100.0 ELSE 1.0 END AS share_pct FROM r),
a AS (SELECT *, {_AVAILABLE.replace('share', 'share_pct')} AS available FROM n)
SELECT term, rank, share_pct AS share, impressions, clicks, {_div('clicks * 100.0', 'available')} AS ctr, orders,
       {_div('CAST(spend AS DOUBLE) * 100.0', 'CAST(sales AS DOUBLE)')} AS acos,
       {_div('orders * 100.0', 'CAST(clicks AS DOUBLE)')} AS acr
FROM a"""

RESOLVE_ATTRIBUTION_SQL = f"""SELECT DISTINCT ON (file_id, line_no) file_id, line_no,
  CASE WHEN orders_14d IS NOT NULL THEN orders_14d ELSE orders_7d END AS orders,
  CASE WHEN orders_14d IS NOT NULL THEN {clean_number_sql('sales_14d', MONEY)}
       ELSE {clean_number_sql('sales_7d', MONEY)} END AS sales,
  CAST(CASE WHEN orders_14d IS NOT NULL THEN 14 ELSE 7 END AS INTEGER) AS window
FROM sb_search_terms"""

CLEAN_AD_NUMBERS_SQL = f"""SELECT DISTINCT ON (file_id, line_no) file_id, line_no,
  {clean_number_sql('impression_share')} AS share, {clean_number_sql('spend', MONEY)} AS spend,
  {clean_number_sql('sales_7d', MONEY)} AS sales
FROM sp_search_terms"""

_MATCH = [("exact", "EXACT"), ("phrase", "PHRASE"), ("broad", "BROAD")]

FLAGS_CTE = ROLLUP_CTE + """,
kw AS (
  SELECT DISTINCT b.asin, t.targeting AS term, t.match_type
  FROM targeting_keywords t JOIN bridge b USING (campaign_name)
  WHERE t.match_type IN ('EXACT', 'PHRASE', 'BROAD') AND t.targeting IS NOT NULL
),
sbm AS (
  SELECT DISTINCT customer_search_term AS term, match_type FROM sb_search_terms
  WHERE customer_search_term IS NOT NULL AND match_type IN ('EXACT', 'PHRASE', 'BROAD')
),
flags AS (
  SELECT r.asin, r.term, """ + ", ".join(
    f"EXISTS (SELECT 1 FROM kw WHERE kw.asin = r.asin AND kw.term = r.term AND kw.match_type = '{m}') AS sp_{n}"
    for n, m in _MATCH
) + ", " + ", ".join(
    f"EXISTS (SELECT 1 FROM sbm WHERE sbm.term = r.term AND sbm.match_type = '{m}') AS sb_{n}" for n, m in _MATCH
) + """
  FROM rollup r
)"""


def _flag(c: str) -> str:
    return f"CASE WHEN {c} THEN 'Targeted' ELSE 'Not Targeted' END"


SP_TARGETING_FLAGS_SQL = f"""WITH {FLAGS_CTE}
SELECT asin, term, {_flag('sp_exact')} AS sp_exact, {_flag('sp_phrase')} AS sp_phrase, {_flag('sp_broad')} AS sp_broad
FROM flags"""

SB_TARGETING_FLAGS_SQL = f"""WITH {FLAGS_CTE},
terms AS (SELECT DISTINCT customer_search_term AS term FROM sp_search_terms WHERE customer_search_term IS NOT NULL)
SELECT t.term, """ + ", ".join(
    f"{_flag(f'EXISTS (SELECT 1 FROM sbm WHERE sbm.term = t.term AND sbm.match_type = {chr(39)}{m}{chr(39)})')} AS sb_{n}"
    for n, m in _MATCH
) + " FROM terms t"

_COVERAGE = [("SP Exact", "sp_exact"), ("SP Phrase", "sp_phrase"), ("SP Broad", "sp_broad"),
             ("SB Exact", "sb_exact"), ("SB Phrase", "sb_phrase"), ("SB Broad", "sb_broad")]


def _names(want: bool) -> str:
    cond = "" if want else "NOT "
    return "concat_ws(', ', " + ", ".join(f"CASE WHEN {cond}{c} THEN '{n}' END" for n, c in _COVERAGE) + ")"


MATCH_COVERAGE_SQL = f"""WITH {FLAGS_CTE}
SELECT asin, term, {_names(True)} AS targeted, {_names(False)} AS untargeted FROM flags"""

TOP_CTE = """
top AS (
  SELECT search_term AS term, click_share_1, click_share_2, click_share_3, conversion_share_1, conversion_share_2,
         conversion_share_3
  FROM top_search_terms WHERE search_term IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY search_term ORDER BY file_id, line_no) = 1
),
competition AS (
  SELECT term, """ + ", ".join(
    f"{p}_top3, 100 - {p}_top3 AS {p}_remaining, "
    f"CASE WHEN {k}_share_3 > 0 THEN {round_half_up_sql(f'(100 - {p}_top3) / {k}_share_3', 2)} ELSE 0.0 END "
    f"AS {p}_intensity"
    for p, k in (("click", "click"), ("conv", "conversion"))
) + """
  FROM (SELECT *, click_share_1 + click_share_2 + click_share_3 AS click_top3,
               conversion_share_1 + conversion_share_2 + conversion_share_3 AS conv_top3 FROM top)
)"""

_COMPETITION = "click_top3, click_remaining, click_intensity, conv_top3, conv_remaining, conv_intensity"

TOP3_SHARES_SQL = f"""WITH {TOP_CTE}
SELECT term, click_share_1 + click_share_2 + click_share_3 AS click_top3,
       conversion_share_1 + conversion_share_2 + conversion_share_3 AS conversion_top3
FROM top"""

COMPETITIVE_INTENSITY_SQL = f"WITH {TOP_CTE} SELECT term, {_COMPETITION} FROM competition"


def _structure(c: str) -> str:
    return (f"CASE WHEN {c} > 5 THEN 'fragmented' WHEN {c} >= 3 THEN 'moderate' "
            f"WHEN {c} > 0 THEN 'concentrated' END")


MARKET_STRUCTURE_SQL = f"""WITH {TOP_CTE}
SELECT term,
  CASE WHEN click_intensity IS NOT NULL AND conv_intensity IS NOT NULL THEN {_structure('click_intensity')} END
    AS click_structure,
  CASE WHEN click_intensity IS NOT NULL AND conv_intensity IS NOT NULL THEN {_structure('conv_intensity')} END
    AS conv_structure
FROM competition"""

ATTACH_TOP_TERMS_SQL = f"""WITH {ROLLUP_CTE}, {TOP_CTE}
SELECT r.asin, r.term, t.click_share_1, t.click_share_2, t.click_share_3, t.conversion_share_1,
       t.conversion_share_2, t.conversion_share_3
FROM rollup r LEFT JOIN top t USING (term)"""

BRAND_COMPETITION_REPORT_SQL = f"""WITH {TOP_CTE},
terms AS (SELECT DISTINCT customer_search_term AS term FROM sb_search_terms WHERE customer_search_term IS NOT NULL)
SELECT t.term, c.click_top3, CASE WHEN c.term IS NULL THEN 0.0 ELSE c.click_remaining END AS click_remaining,
       CASE WHEN c.term IS NULL THEN 0.0 ELSE c.click_intensity END AS click_intensity,
       c.conv_top3, CASE WHEN c.term IS NULL THEN 0.0 ELSE c.conv_remaining END AS conv_remaining,
       CASE WHEN c.term IS NULL THEN 0.0 ELSE c.conv_intensity END AS conv_intensity
FROM terms t LEFT JOIN competition c USING (term)"""

ATTACH_TRENDS_SQL = f"""WITH {ENDPOINTS_CTE}, {ROLLUP_CTE}
SELECT r.asin, r.term, coalesce(l.vol_trend, 'N/A') AS vol_trend, coalesce(l.imp_trend, 'N/A') AS imp_trend,
       coalesce(l.click_trend, 'N/A') AS click_trend, coalesce(l.purch_trend, 'N/A') AS purch_trend,
       CAST(coalesce(l.points, 0) AS BIGINT) AS points
FROM rollup r LEFT JOIN labels l USING (term)"""

# Mean monthly volume per funnel term: total volume over the number of observed months.
VOLUME_CTE = KEPT_ROWS_CTE + """,
vrolled AS (SELECT term, last_day(report_date) AS period, coalesce(sum(query_volume), 0) AS v FROM kept GROUP BY ALL),
volumes AS (
  SELECT term, CAST(sum(v) AS DOUBLE) / (SELECT count(DISTINCT period) FROM vrolled) AS avg_volume
  FROM vrolled GROUP BY term
)"""

LOW_CTE = VOLUME_CTE + ", " + ROLLUP_CTE.lstrip() + """,
low AS (
  SELECT r.asin, r.term, r.orders, r.clicks, r.spend, coalesce(v.avg_volume, 0.0) AS avg_volume
  FROM rollup r LEFT JOIN volumes v USING (term) WHERE r.orders < 3
)"""

ATTACH_AVG_VOLUME_SQL = f"""WITH {VOLUME_CTE}, {ROLLUP_CTE.lstrip()}
SELECT r.asin, r.term, coalesce(v.avg_volume, 0.0) AS avg_volume FROM rollup r LEFT JOIN volumes v USING (term)"""

VOLUME_TIER_SQL = f"""WITH {LOW_CTE}
SELECT asin, term, orders, avg_volume, CASE WHEN avg_volume >= 1000 THEN 'high' ELSE 'low' END AS tier FROM low"""

LOW_ORDER_REPORT_SQL = f"""WITH {LOW_CTE}
SELECT asin, term, orders, clicks, spend, avg_volume, CASE WHEN avg_volume >= 1000 THEN 'high' ELSE 'low' END AS tier
FROM low"""

HIGH_VOLUME_OPPORTUNITIES_SQL = f"""WITH {LOW_CTE},
ranked AS (
  SELECT asin, CAST(row_number() OVER (PARTITION BY asin ORDER BY avg_volume DESC, term ASC) AS INTEGER) AS position,
         term, orders, avg_volume
  FROM low WHERE avg_volume >= 1000
)
SELECT * FROM ranked WHERE position <= 10"""

LOW_VOLUME_REVIEW_SQL = f"""WITH {LOW_CTE}
SELECT asin, CAST(row_number() OVER (PARTITION BY asin ORDER BY avg_volume DESC, term ASC) AS INTEGER) AS position,
       term, orders, avg_volume
FROM low WHERE avg_volume < 1000"""

SCORECARD_CTE = ROLLUP_CTE + f""",
kept3 AS (SELECT * FROM rollup WHERE orders >= 3),
k1 AS (
  SELECT asin, term, rank,
         share * CASE WHEN max(share) OVER (PARTITION BY asin) <= 1 THEN 100.0 ELSE 1.0 END AS share,
         impressions, clicks, orders, {_div('orders * 100.0', 'CAST(clicks AS DOUBLE)')} AS acr
  FROM kept3
),
card AS (
  SELECT k1.*, b.baseline, {round_half_up_sql('acr - b.baseline', 2)} AS delta, {_CATEGORY} AS category
  FROM k1 LEFT JOIN baselines b USING (asin)
)"""

IMPRESSION_SHARE_SCORECARD_SQL = f"""WITH {SCORECARD_CTE}
SELECT asin, term, rank, share, impressions, clicks, orders, acr, baseline, delta, category FROM card"""

ACTION_LISTS_SQL = f"""WITH {SCORECARD_CTE}
SELECT asin, category,
       CAST(row_number() OVER (PARTITION BY asin, category ORDER BY orders DESC, term ASC) AS INTEGER) AS position,
       term, orders
FROM card"""

FILTER_SCORECARD_SQL = f"""WITH {SCORECARD_CTE}
SELECT asin, term, orders, acr, category FROM card
WHERE category = 'Promising - Scale Impression Share' AND orders >= 10"""

SCORECARD_SUMMARY_SQL = f"""WITH {SCORECARD_CTE}
SELECT asin, CAST(count(*) AS BIGINT) AS terms,
       CAST(count(*) FILTER (WHERE contains(category, 'High Performing')) AS BIGINT) AS high_performing,
       CAST(count(*) FILTER (WHERE contains(category, 'Promising')) AS BIGINT) AS promising,
       CAST(count(*) FILTER (WHERE contains(category, 'Gray Zone')) AS BIGINT) AS gray_zone,
       CAST(sum(orders) AS BIGINT) AS total_orders
FROM card GROUP BY asin"""

CATEGORY_COUNTS_SQL = f"""WITH {SCORECARD_CTE}
SELECT asin, category, CAST(count(*) AS BIGINT) AS terms FROM card GROUP BY asin, category"""

BUNDLE_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS report, CAST(count(DISTINCT (file_id, line_no)) AS BIGINT) AS rows, "
    + (f"CAST(count(DISTINCT {a}) AS BIGINT)" if a else "CAST(NULL AS BIGINT)") + f" AS asins FROM {t}"
    for t, a in [
        ("sp_search_terms", None), ("sb_search_terms", None), ("advertised_products", "advertised_asin"),
        ("targeting_keywords", None), ("business_report", "child_asin"), ("top_search_terms", None),
    ]
)

DISTINCT_KEYS_SQL = """SELECT DISTINCT key_kind, value FROM (
  SELECT 'term' AS key_kind, customer_search_term AS value FROM sp_search_terms
  UNION ALL SELECT 'asin', advertised_asin FROM advertised_products
  UNION ALL SELECT 'campaign', campaign_name FROM advertised_products
  UNION ALL SELECT 'keyword', targeting FROM targeting_keywords
) WHERE value IS NOT NULL"""

AD_TERM_ROLLUP_STREAM_SQL = f"""WITH s AS (
  SELECT DISTINCT ON (file_id, line_no) campaign_name, customer_search_term AS term, impressions, clicks, orders_7d,
         {clean_number_sql('spend', MONEY)} AS spend
  FROM sp_search_terms WHERE customer_search_term IS NOT NULL
)
SELECT campaign_name, term, CAST(coalesce(sum(impressions), 0) AS BIGINT) AS impressions,
       CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks, CAST(coalesce(sum(orders_7d), 0) AS BIGINT) AS orders,
       CAST(coalesce(sum(spend), 0) AS {MONEY}) AS spend, CAST(count(*) AS BIGINT) AS rows
FROM s GROUP BY campaign_name, term"""

SP_TERM_UPSERT_SQL = """SELECT s.campaign_name, s.ad_group_name, s.targeting, s.match_type, s.customer_search_term,
       s.report_date, s.file_id, s.line_no, s.impressions, s.clicks, s.orders_7d, s.spend, s.sales_7d
FROM sp_search_terms s JOIN report_files f USING (file_id)
WHERE s.customer_search_term IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY s.campaign_name, s.ad_group_name, s.targeting, s.match_type, s.customer_search_term, s.report_date
  ORDER BY f.modified_at DESC, s.file_id DESC, s.line_no DESC) = 1"""

CAMPAIGN_SUMMARY_SQL = f"""WITH {SP_ROWS_CTE},
c AS (
  SELECT campaign_name, count(DISTINCT term) AS terms, sum(impressions) AS impressions, sum(clicks) AS clicks,
         sum(spend) AS spend, sum(orders) AS orders, sum(sales) AS sales
  FROM sp GROUP BY campaign_name
),
a AS (SELECT campaign_name, count(*) AS asins FROM bridge GROUP BY campaign_name)
SELECT c.campaign_name, CAST(coalesce(a.asins, 0) AS BIGINT) AS asins, CAST(terms AS BIGINT) AS terms,
       CAST(coalesce(impressions, 0) AS BIGINT) AS impressions, CAST(coalesce(clicks, 0) AS BIGINT) AS clicks,
       CAST(coalesce(spend, 0) AS {MONEY}) AS spend, CAST(coalesce(orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(sales, 0) AS {MONEY}) AS sales,
       {_div('CAST(spend AS DOUBLE) * 100.0', 'CAST(sales AS DOUBLE)')} AS acos,
       {_div('orders * 100.0', 'CAST(clicks AS DOUBLE)')} AS acr
FROM c LEFT JOIN a USING (campaign_name)"""

WASTED_SPEND_TERMS_SQL = f"""WITH {ROLLUP_CTE}
SELECT asin, CAST(row_number() OVER (PARTITION BY asin ORDER BY spend DESC, term ASC) AS INTEGER) AS position,
       term, clicks, spend
FROM rollup WHERE spend > 0 AND orders = 0"""
