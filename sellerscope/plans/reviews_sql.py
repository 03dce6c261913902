"""Independent SQL (DuckDB dialect) for the review tables, over views named after the landing tables.

The wide tables are stated as joins of the statements of the reports they put side by side.
"""

from __future__ import annotations

from sellerscope.plans import ads_sql as ASQL
from sellerscope.plans import funnel_sql as FSQL
from sellerscope.plans.ads_sql import MONEY, clean_number_sql, round_half_up_sql


def _competition(prefix: str, kind: str) -> str:
    top3 = f"coalesce({kind}_share_1 + {kind}_share_2 + {kind}_share_3, 0.0)"
    third = f"{kind}_share_3"
    return f"""{top3} AS {prefix}_top3, 100 - {top3} AS {prefix}_remaining,
  CASE WHEN {third} > 0 THEN {round_half_up_sql(f'((100 - {top3}) / {third})', 2)} ELSE 0.0 END AS {prefix}_intensity"""


FULL_SCORECARD_SQL = f"""
SELECT s.*, r.action, f.sp_exact, f.sp_phrase, f.sp_broad, b.sb_exact, b.sb_phrase, b.sb_broad,
  {_competition('click', 'click')}, {_competition('conv', 'conversion')},
  t.vol_trend, t.imp_trend, t.click_trend, t.purch_trend, t.points
FROM ({ASQL.IMPRESSION_SHARE_SCORECARD_SQL}) s
JOIN ({ASQL.RECOMMEND_SQL}) r USING (asin, term)
JOIN ({ASQL.SP_TARGETING_FLAGS_SQL}) f USING (asin, term)
JOIN ({ASQL.SB_TARGETING_FLAGS_SQL}) b USING (term)
JOIN ({ASQL.ATTACH_TOP_TERMS_SQL}) c USING (asin, term)
JOIN ({ASQL.ATTACH_TRENDS_SQL}) t USING (asin, term)"""

LOW_ORDER_TRIAGE_SQL = f"""
SELECT asin, term, p.rank, p.share, p.impressions, p.clicks, p.orders, p.acr,
  f.sp_exact, f.sp_phrase, f.sp_broad, b.sb_exact, b.sb_phrase, b.sb_broad, c.click_top3, c.conversion_top3,
  t.vol_trend, t.imp_trend, t.click_trend, t.purch_trend, t.points, v.avg_volume,
  CASE WHEN v.avg_volume >= 1000 THEN 'high' ELSE 'low' END AS tier
FROM ({ASQL.PRODUCT_TERM_REPORT_SQL}) p
JOIN ({ASQL.SP_TARGETING_FLAGS_SQL}) f USING (asin, term)
JOIN ({ASQL.SB_TARGETING_FLAGS_SQL}) b USING (term)
LEFT JOIN ({ASQL.TOP3_SHARES_SQL}) c USING (term)
JOIN ({ASQL.ATTACH_TRENDS_SQL}) t USING (asin, term)
JOIN ({ASQL.ATTACH_AVG_VOLUME_SQL}) v USING (asin, term)
WHERE p.orders < 3"""

PRODUCT_KEYWORD_REPORT_SQL = f"""
SELECT p.*, f.sp_exact AS exact, f.sp_phrase AS phrase, f.sp_broad AS broad, c.click_top3, c.conversion_top3
FROM ({ASQL.PRODUCT_TERM_REPORT_SQL}) p
JOIN ({ASQL.SP_TARGETING_FLAGS_SQL}) f USING (asin, term)
LEFT JOIN ({ASQL.TOP3_SHARES_SQL}) c USING (term)"""

DEMAND_ADS_MONTHLY_SQL = f"""WITH {FSQL.KEPT_ROWS_CTE},
sp AS (SELECT DISTINCT ON (file_id, line_no) * FROM sp_search_terms WHERE customer_search_term IS NOT NULL),
sb AS (SELECT DISTINCT ON (file_id, line_no) * FROM sb_search_terms WHERE customer_search_term IS NOT NULL),
lines AS (
  SELECT term, report_date, query_volume, purchase_count, NULL AS sp_clicks, NULL AS sp_spend, NULL AS sp_orders,
    NULL AS sp_sales, NULL AS sb_clicks, NULL AS sb_spend, NULL AS sb_orders, NULL AS sb_sales
  FROM kept
  UNION ALL
  SELECT customer_search_term, report_date, NULL, NULL, clicks, {clean_number_sql('spend', MONEY)}, orders_7d,
    {clean_number_sql('sales_7d', MONEY)}, NULL, NULL, NULL, NULL
  FROM sp
  UNION ALL
  SELECT customer_search_term, report_date, NULL, NULL, NULL, NULL, NULL, NULL, clicks,
    {clean_number_sql('spend', MONEY)}, CASE WHEN orders_14d IS NULL THEN orders_7d ELSE orders_14d END,
    CASE WHEN orders_14d IS NULL THEN {clean_number_sql('sales_7d', MONEY)} ELSE {clean_number_sql('sales_14d', MONEY)} END
  FROM sb
)
SELECT term, last_day(report_date) AS period, coalesce(sum(query_volume), 0) AS query_volume,
  coalesce(sum(purchase_count), 0) AS purchase_count, coalesce(sum(sp_clicks), 0) AS sp_clicks,
  coalesce(sum(sp_spend), 0) AS sp_spend, coalesce(sum(sp_orders), 0) AS sp_orders,
  coalesce(sum(sp_sales), 0) AS sp_sales, coalesce(sum(sb_clicks), 0) AS sb_clicks,
  coalesce(sum(sb_spend), 0) AS sb_spend, coalesce(sum(sb_orders), 0) AS sb_orders,
  coalesce(sum(sb_sales), 0) AS sb_sales
FROM lines GROUP BY ALL"""

KEYWORD_BID_REVIEW_SQL = f"""WITH
keywords AS (
  SELECT k.* FROM targeting_keywords k LEFT JOIN report_files f USING (file_id)
  WHERE match_type IN ('EXACT', 'PHRASE', 'BROAD')
  QUALIFY row_number() OVER (PARTITION BY campaign_name, ad_group_name, targeting, match_type
                             ORDER BY f.modified_at DESC NULLS LAST, file_id DESC, line_no DESC) = 1
),
results AS (
  SELECT campaign_name, ad_group_name, targeting, match_type, sum(clicks) AS clicks,
    sum({clean_number_sql('spend', MONEY)}) AS spend, sum(orders_7d) AS orders,
    sum({clean_number_sql('sales_7d', MONEY)}) AS sales
  FROM (SELECT DISTINCT ON (file_id, line_no) * FROM sp_search_terms) GROUP BY ALL
)
SELECT campaign_name, ad_group_name, targeting, match_type, bid, state, coalesce(clicks, 0) AS clicks,
  coalesce(spend, 0) AS spend, coalesce(orders, 0) AS orders, coalesce(sales, 0) AS sales,
  CAST(spend AS DOUBLE) / nullif(clicks, 0) AS cpc, 100 * CAST(spend AS DOUBLE) / nullif(CAST(sales AS DOUBLE), 0) AS acos
FROM keywords LEFT JOIN results USING (campaign_name, ad_group_name, targeting, match_type)"""

KEYWORD_HARVEST_SQL = f"""WITH
found AS (
  SELECT b.asin, s.customer_search_term AS term, s.campaign_name, s.targeting, s.clicks, s.orders_7d AS orders,
    {clean_number_sql('s.spend', MONEY)} AS spend, {clean_number_sql('s.sales_7d', MONEY)} AS sales
  FROM (SELECT DISTINCT ON (file_id, line_no) * FROM sp_search_terms) s
  JOIN (SELECT DISTINCT advertised_asin AS asin, campaign_name FROM advertised_products WHERE advertised_asin IS NOT NULL) b
    USING (campaign_name)
  WHERE s.customer_search_term IS NOT NULL AND s.match_type IS DISTINCT FROM 'EXACT'
),
source AS (
  SELECT asin, term, campaign_name, targeting FROM found GROUP BY asin, term, campaign_name, targeting
  QUALIFY row_number() OVER (PARTITION BY asin, term ORDER BY coalesce(sum(orders), 0) DESC, campaign_name,
                             targeting NULLS LAST) = 1
),
total AS (
  SELECT asin, term, coalesce(sum(clicks), 0) AS clicks, coalesce(sum(spend), 0) AS spend, sum(orders) AS orders,
    coalesce(sum(sales), 0) AS sales
  FROM found GROUP BY ALL HAVING sum(orders) > 0
)
SELECT asin, term, clicks, spend, orders, sales, CAST(spend AS DOUBLE) / nullif(clicks, 0) AS cpc,
  100 * CAST(spend AS DOUBLE) / nullif(CAST(sales AS DOUBLE), 0) AS acos,
  campaign_name AS source_campaign, targeting AS source_targeting
FROM total JOIN source USING (asin, term) JOIN ({ASQL.SP_TARGETING_FLAGS_SQL}) f USING (asin, term)
WHERE f.sp_exact = 'Not Targeted'"""

WEEKLY_AD_REVIEW_SQL = f"""WITH {FSQL.WEEKLY_ENDPOINTS_CTE},
weeks AS (
  SELECT b.asin, s.customer_search_term AS term, CAST(date_trunc('week', s.report_date) AS DATE) AS week,
    coalesce(sum(s.impressions), 0) AS impressions, coalesce(sum(s.clicks), 0) AS clicks,
    coalesce(sum({clean_number_sql('s.spend', MONEY)}), 0) AS spend, coalesce(sum(s.orders_7d), 0) AS orders,
    coalesce(sum({clean_number_sql('s.sales_7d', MONEY)}), 0) AS sales
  FROM (SELECT DISTINCT ON (file_id, line_no) * FROM sp_search_terms) s
  JOIN (SELECT DISTINCT advertised_asin AS asin, campaign_name FROM advertised_products WHERE advertised_asin IS NOT NULL) b
    USING (campaign_name)
  WHERE s.customer_search_term IS NOT NULL GROUP BY ALL
)
SELECT w.asin, w.term, w.week, w.impressions, w.clicks, w.spend, w.orders, w.sales,
  100 * CAST(w.spend AS DOUBLE) / nullif(CAST(w.sales AS DOUBLE), 0) AS acos, 100.0 * w.orders / nullif(w.clicks, 0) AS acr,
  w.clicks - coalesce(b.clicks, 0) AS clicks_change, w.spend - coalesce(b.spend, 0) AS spend_change,
  w.orders - coalesce(b.orders, 0) AS orders_change,
  coalesce(p.query_volume, 0) AS query_volume, coalesce(p.impression_share, 0) AS impression_share,
  {', '.join(f"coalesce(l.{c}, 'N/A') AS {c}" for c in ('vol_trend', 'imp_trend', 'click_trend', 'purch_trend'))}
FROM weeks w
LEFT JOIN weeks b ON b.asin = w.asin AND b.term = w.term AND b.week = w.week - 7
LEFT JOIN panel p ON p.term = w.term AND p.period = w.week
LEFT JOIN labels l ON l.term = w.term"""

DOUBLE_COUNTED_DEMAND_SQL = f"""WITH {FSQL.KEPT_ROWS_CTE}
SELECT term, report_date, count(*) AS rows, count(DISTINCT file_id) AS files, coalesce(sum(query_volume), 0) AS query_volume,
  coalesce(max(query_volume), 0) AS largest_volume,
  coalesce(sum(query_volume), 0) - coalesce(max(query_volume), 0) AS excess
FROM kept GROUP BY term, report_date HAVING count(*) > 1"""
