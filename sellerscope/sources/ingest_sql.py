"""Independent SQL (DuckDB dialect) for file routing and typed ingest, over views named after the landing tables."""

from __future__ import annotations

from sellerscope.plans.ads_sql import MONEY, clean_number_sql
from sellerscope.sources.ingest import KIND_RULES


def _kind_sql(name: str = "lower(file_name)") -> str:
    branches = []
    for kind, token, extensions in KIND_RULES:
        ends = " OR ".join(f"ends_with({name}, '{e}')" for e in extensions)
        branches.append(f"WHEN contains({name}, '{token}') AND ({ends}) THEN '{kind}'")
    return "CASE " + " ".join(branches) + " END"


KIND_SQL = _kind_sql()

CLASSIFY_REPORT_FILES_SQL = f"SELECT file_id, file_name, {KIND_SQL} AS kind FROM report_files"

REPORT_FILE_CATALOG_SQL = f"""WITH k AS (
  SELECT *, {KIND_SQL} AS kind,
         try_strptime(nullif(regexp_extract(file_name, '([0-9]{{8}})', 1), ''), '%Y%m%d') AS stamp
  FROM report_files
)
SELECT file_id, file_name, kind,
  CASE WHEN kind = 'ad_products' THEN coalesce(list_filter(sheet_names, lambda s: s <> 'Sheet1')[1], sheet_names[1])
       WHEN kind = 'targeting' THEN sheet_names[1] END AS sheet,
  kind IS NOT NULL AS loaded,
  CAST(date_diff('day', CAST(stamp AS DATE),
       DATE '1970-01-01' + CAST(floor(epoch(modified_at) / 86400) AS INTEGER)) AS INTEGER) AS lag_days
FROM k"""

FILE_LOAD_STATUS_SQL = """WITH lines AS (
  SELECT file_id, line_no, search_query IS NULL AS null_key FROM search_funnel
  UNION ALL SELECT file_id, line_no, customer_search_term IS NULL OR campaign_name IS NULL FROM sp_search_terms
  UNION ALL SELECT file_id, line_no, customer_search_term IS NULL OR campaign_name IS NULL FROM sb_search_terms
  UNION ALL SELECT file_id, line_no, advertised_asin IS NULL OR campaign_name IS NULL FROM advertised_products
  UNION ALL SELECT file_id, line_no, targeting IS NULL OR campaign_name IS NULL FROM targeting_keywords
  UNION ALL SELECT file_id, line_no, child_asin IS NULL FROM business_report
  UNION ALL SELECT file_id, line_no, search_term IS NULL FROM top_search_terms
),
once AS (SELECT DISTINCT ON (file_id, line_no) * FROM lines),
per_file AS (SELECT file_id, count(*) AS r, count(*) FILTER (WHERE null_key) AS n FROM once GROUP BY file_id)
SELECT f.file_id, CAST(coalesce(r, 0) AS BIGINT) AS rows_read, CAST(coalesce(n, 0) AS BIGINT) AS rows_null_key,
       CAST(coalesce(r, 0) - coalesce(n, 0) AS BIGINT) AS rows_kept,
       CASE WHEN coalesce(r, 0) = 0 THEN 'empty' ELSE 'ok' END AS status
FROM report_files f LEFT JOIN per_file USING (file_id)"""

_SP_FILES = "SELECT file_id FROM report_files WHERE contains(lower(file_name), 'sp_st_imp') AND ends_with(lower(file_name), '.csv')"
_SB_FILES = "SELECT file_id FROM report_files WHERE contains(lower(file_name), 'sb_st_imp') AND ends_with(lower(file_name), '.csv')"

SP_TERMS_INGEST_SQL = f"""SELECT DISTINCT ON (file_id, line_no) file_id, line_no, report_date, campaign_name, match_type,
  customer_search_term AS term, CAST(impression_rank AS DOUBLE) AS rank, {clean_number_sql('impression_share')} AS share,
  impressions, clicks, {clean_number_sql('spend', MONEY)} AS spend, orders_7d AS orders,
  {clean_number_sql('sales_7d', MONEY)} AS sales
FROM sp_search_terms
WHERE customer_search_term IS NOT NULL AND file_id IN ({_SP_FILES})"""

SB_TERMS_INGEST_SQL = f"""SELECT DISTINCT ON (file_id, line_no) file_id, line_no, report_date, campaign_name, match_type,
  customer_search_term AS term, CAST(impression_rank AS DOUBLE) AS rank, {clean_number_sql('impression_share')} AS share,
  impressions, clicks, {clean_number_sql('spend', MONEY)} AS spend,
  CASE WHEN orders_14d IS NOT NULL THEN orders_14d ELSE orders_7d END AS orders,
  CASE WHEN orders_14d IS NOT NULL THEN {clean_number_sql('sales_14d', MONEY)}
       ELSE {clean_number_sql('sales_7d', MONEY)} END AS sales,
  CAST(CASE WHEN orders_14d IS NOT NULL THEN 14 ELSE 7 END AS INTEGER) AS window
FROM sb_search_terms
WHERE customer_search_term IS NOT NULL AND file_id IN ({_SB_FILES})"""

