"""Helpers for tests: building small landing tables and comparing a DataFrame with DuckDB SQL."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

LANDING_TABLES = [
    "report_files", "search_funnel", "sp_search_terms", "sb_search_terms", "advertised_products",
    "targeting_keywords", "business_report", "top_search_terms",
]

# Landing schemas, as the tables are exported.
SCHEMAS = {
    "report_files": pa.schema([
        ("file_id", pa.int64()), ("file_name", pa.string()), ("size_bytes", pa.int64()),
        ("modified_at", pa.timestamp("us", tz="UTC")), ("sheet_names", pa.list_(pa.string())),
        ("preamble", pa.string()),
    ]),
    "search_funnel": pa.schema([
        ("file_id", pa.int64()), ("line_no", pa.int64()), ("report_date", pa.string()), ("search_query", pa.string()),
        ("query_score", pa.float64()), ("query_volume", pa.int64()), ("impression_share", pa.float64()),
        ("click_rate", pa.float64()), ("click_share", pa.float64()), ("cart_add_rate", pa.float64()),
        ("cart_add_share", pa.float64()), ("purchase_count", pa.int64()), ("purchase_rate", pa.float64()),
        ("purchase_share", pa.float64()),
    ]),
    "sp_search_terms": pa.schema([
        ("file_id", pa.int64()), ("line_no", pa.int64()), ("report_date", pa.date32()), ("campaign_name", pa.string()),
        ("ad_group_name", pa.string()), ("targeting", pa.string()), ("match_type", pa.string()),
        ("customer_search_term", pa.string()), ("impression_rank", pa.float64()), ("impression_share", pa.string()),
        ("impressions", pa.int64()), ("clicks", pa.int64()), ("spend", pa.string()), ("orders_7d", pa.int64()),
        ("sales_7d", pa.string()),
    ]),
    "sb_search_terms": pa.schema([
        ("file_id", pa.int64()), ("line_no", pa.int64()), ("report_date", pa.date32()), ("campaign_name", pa.string()),
        ("match_type", pa.string()), ("customer_search_term", pa.string()), ("impression_rank", pa.float64()),
        ("impression_share", pa.string()), ("impressions", pa.int64()), ("clicks", pa.int64()), ("spend", pa.string()),
        ("orders_14d", pa.int64()), ("sales_14d", pa.string()), ("orders_7d", pa.int64()), ("sales_7d", pa.string()),
    ]),
    "advertised_products": pa.schema([
        ("file_id", pa.int64()), ("line_no", pa.int64()), ("campaign_name", pa.string()),
        ("ad_group_name", pa.string()), ("advertised_asin", pa.string()), ("advertised_sku", pa.string()),
        ("impressions", pa.int64()), ("clicks", pa.int64()), ("spend", pa.string()),
    ]),
    "targeting_keywords": pa.schema([
        ("file_id", pa.int64()), ("line_no", pa.int64()), ("campaign_name", pa.string()),
        ("ad_group_name", pa.string()), ("targeting", pa.string()), ("match_type", pa.string()),
        ("bid", pa.float64()), ("state", pa.string()),
    ]),
    "business_report": pa.schema([
        ("file_id", pa.int64()), ("line_no", pa.int64()), ("parent_asin", pa.string()), ("child_asin", pa.string()),
        ("title", pa.string()), ("sessions", pa.int64()), ("page_views", pa.int64()),
        ("unit_session_percentage", pa.string()), ("units_ordered", pa.int64()), ("ordered_product_sales", pa.string()),
    ]),
    "top_search_terms": pa.schema([
        ("file_id", pa.int64()), ("line_no", pa.int64()), ("search_frequency_rank", pa.int64()),
        ("search_term", pa.string()),
        *[(f"{c}_{i}", pa.string() if c == "top_clicked_asin" else pa.float64())
          for i in (1, 2, 3) for c in ("top_clicked_asin", "click_share", "conversion_share")],
    ]),
}


def write_tables(folder: str, **tables: list[dict]) -> str:
    """Write landing tables from lists of row dicts (missing columns are null); absent tables are empty."""
    os.makedirs(folder, exist_ok=True)
    for name in LANDING_TABLES:
        schema = SCHEMAS[name]
        rows = tables.get(name, [])
        columns = {f.name: [r.get(f.name) for r in rows] for f in schema}
        pq.write_table(pa.table(columns, schema=schema), f"{folder}/{name}.parquet")
    return folder


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in LANDING_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(round(x, 6)) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b) -> bool:
    if a == b:
        return True
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    return False


def assert_matches_sql(df, con, sql: str) -> int:
    """Same columns, same row count and the same rows (order ignored, doubles to a relative 1e-6)."""
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    want = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    assert df.columns == cols
    assert len(got) == len(want)
    got.sort(key=_key)
    want.sort(key=_key)
    for a, b in zip(got, want):
        assert all(_close(x, y) for x, y in zip(a, b)), (a, b)
    return len(got)
