"""Series of a few search terms, looked up in a stored panel without reading all of it.

The panel is stored as the monthly rollup in order of term, so the rows of a term lie side by side.  Parquet keeps the least and
greatest term of each row group and a Bloom filter of its terms, and a lookup skips every group that can't hold a term.
Months without rows of a term are not stored; the short list of months beside the rollup fills them in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerscope.operators import panel as P
from sellerscope.session import run_dir
from sellerscope.sources.tables import read_raw

TERMS = ("lumora blender", "kettle", "lamp")
#: Bytes of a row group: what a lookup reads at least.
GROUP_BYTES = 8 << 20


def store_series(search_funnel: DataFrame, path: str, freq: str = "month") -> None:
    """Write the rollup by term, and its months, under ``path``."""
    rolled = P.rollup(P.funnel_rows(search_funnel), freq)
    by_term = rolled.repartitionByRange("term", "period").sortWithinPartitions("term", "period")
    writer = by_term.write.option("parquet.block.size", GROUP_BYTES).option("parquet.bloom.filter.enabled#term", "true")
    writer.parquet(f"{path}/rollup")
    P.observed_periods(search_funnel, freq).coalesce(1).write.parquet(f"{path}/periods")


def look_up(spark: SparkSession, path: str, terms: list[str] | tuple[str, ...]) -> DataFrame:
    """The panel rows of the given terms (exact text) from a stored panel; unknown terms have none."""
    found = spark.read.parquet(f"{path}/rollup").where(F.col("term").isin(list(terms)))
    return P.fill_observed_periods(found, spark.read.parquet(f"{path}/periods"))


def term_series(
    spark: SparkSession, data_dir: str, terms: list[str] | tuple[str, ...] = TERMS, stored: str | None = None
) -> DataFrame:
    """The full monthly series of the given terms.  ``stored`` names a panel of ``store_series``; without it one is written."""
    if stored is None:
        stored = run_dir(spark, "term_series")
        store_series(read_raw(spark, data_dir, "search_funnel"), stored)
    return look_up(spark, stored, terms)
