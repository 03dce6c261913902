"""The landing tables: one row per data line of an exported report file.

Every report row carries ``file_id`` (its file, see ``report_files``) and ``line_no`` (its line in that file).  A
row can land twice verbatim; rows equal in (``file_id``, ``line_no``) are equal in every column, so
``once_per_line`` keeps one of them.  Text keys are kept exactly as exported: case, spaces and Unicode form
distinguish two terms, campaigns or ASINs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

# The report tables and the columns each job relies on.
REPORT_COLUMNS = {
    "report_files": ["file_id", "file_name", "size_bytes", "modified_at", "sheet_names", "preamble"],
    "search_funnel": [
        "file_id", "line_no", "report_date", "search_query", "query_score", "query_volume", "impression_share",
        "click_rate", "click_share", "cart_add_rate", "cart_add_share", "purchase_count", "purchase_rate",
        "purchase_share",
    ],
    "sp_search_terms": [
        "file_id", "line_no", "report_date", "campaign_name", "ad_group_name", "targeting", "match_type",
        "customer_search_term", "impression_rank", "impression_share", "impressions", "clicks", "spend",
        "orders_7d", "sales_7d",
    ],
    "sb_search_terms": [
        "file_id", "line_no", "report_date", "campaign_name", "match_type", "customer_search_term",
        "impression_rank", "impression_share", "impressions", "clicks", "spend", "orders_14d", "sales_14d",
        "orders_7d", "sales_7d",
    ],
    "advertised_products": [
        "file_id", "line_no", "campaign_name", "ad_group_name", "advertised_asin", "advertised_sku",
        "impressions", "clicks", "spend",
    ],
    "targeting_keywords": [
        "file_id", "line_no", "campaign_name", "ad_group_name", "targeting", "match_type", "bid", "state",
    ],
    "business_report": [
        "file_id", "line_no", "parent_asin", "child_asin", "title", "sessions", "page_views",
        "unit_session_percentage", "units_ordered", "ordered_product_sales",
    ],
    "top_search_terms": [
        "file_id", "line_no", "search_frequency_rank", "search_term", "top_clicked_asin_1", "click_share_1",
        "conversion_share_1", "top_clicked_asin_2", "click_share_2", "conversion_share_2", "top_clicked_asin_3",
        "click_share_3", "conversion_share_3",
    ],
}

REPORT_TABLES = [name for name in REPORT_COLUMNS if name != "report_files"]

LINE_KEY = ["file_id", "line_no"]


class MissingColumnsError(ValueError):
    """A report table lacks a column a job needs; raised before any Spark job starts."""


class Prepared(str):
    """The path of a landing folder that carries tables computed from it, each under the name of the function that computes it.

    Jobs over such a folder read those tables instead of computing them again (see ``prepared``).
    """

    def __new__(cls, path: str, **tables: DataFrame):
        folder = super().__new__(cls, path)
        folder.tables = getattr(path, "tables", {}) | tables
        return folder


def prepared(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let ``job(spark, data_dir)`` return its table from a ``Prepared`` folder that carries it.  Calls with more arguments
    always compute."""
    @wraps(job)
    def read_or_compute(spark: SparkSession, data_dir: str, *args, **kwargs) -> DataFrame:
        ready = {} if args or kwargs else getattr(data_dir, "tables", {})
        return ready[job.__name__] if job.__name__ in ready else job(spark, data_dir, *args, **kwargs)
    return read_or_compute


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str, required: list[str] | None = None) -> DataFrame:
    """The table as landed, copies included.  Checks ``required`` columns against the file schema first."""
    df = spark.read.parquet(table_path(data_dir, name))
    need = required if required is not None else REPORT_COLUMNS.get(name, [])
    missing = [c for c in need if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{name} lacks required columns {missing}")
    return df


def once_per_line(df: DataFrame, together: list[str] | None = None) -> DataFrame:
    """One row per (file_id, line_no): drops rows that landed more than once.

    ``df`` must carry ``file_id`` and ``line_no`` and only columns computed from the row itself.  Copies of a
    line are equal in every column, so a distinct over those columns keeps exactly one row per line.  It plans
    as a hash aggregate whose keys are the columns and whose buffers are empty: copies inside a task vanish in
    the map-side step, and rows spread evenly over the shuffle because the line key is unique.  Project the
    columns a job needs before calling it, so only those travel.

    ``together`` deals the rows by those columns instead, so that grouping by them afterwards takes no second shuffle.  Name
    columns of which no single value has a large share of the rows.
    """
    missing = [c for c in LINE_KEY if c not in df.columns]
    if missing:
        raise ValueError(f"once_per_line needs the line key, missing {missing}")
    return (df.repartition(*together) if together else df).distinct()


def read_report(spark: SparkSession, data_dir: str, name: str, required: list[str] | None = None) -> DataFrame:
    """A report table with each exported line once."""
    df = read_raw(spark, data_dir, name, required)
    return once_per_line(df) if name != "report_files" else df
