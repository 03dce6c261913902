"""Frequent search terms and distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def heavy_hitters(terms: DataFrame, share: float = 0.01) -> DataFrame:
    """Terms that hold at least ``share`` of all rows, with their row counts.

    Counts are exact.  Each task adds up its own terms first, so a hot term costs one row per task in the shuffle.
    """
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("est_rows"))
    return counts.where(F.col("est_rows") >= share * terms.agg(F.count(F.lit(1))).scalar())


# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01


def approx_distinct_by(rows: DataFrame, key: str, value: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per ``key``: estimated distinct ``value`` count (HyperLogLog++) and the exact row count."""
    return rows.groupBy(key).agg(
        F.approx_count_distinct(value, rsd).cast("bigint").alias("est_terms"),
        F.count(F.lit(1)).alias("rows"),
    )


# Registers of a mergeable distinct count, as a power of two: a standard error of 0.7% in 16 KB.
SKETCH_BITS = 14


def distinct_sketches(rows: DataFrame, key: str, value: str) -> DataFrame:
    """(key, sketch): one mergeable summary of the distinct values of each key."""
    return rows.groupBy(key).agg(F.hll_sketch_agg(value, SKETCH_BITS).alias("sketch"))


def distinct_in_ranges(sketches: DataFrame, key: str) -> DataFrame:
    """(first, last, estimate) of every range of keys, from the sketches of ``distinct_sketches`` alone.

    Each range adds one sketch to the range that ends a key earlier.  ``key`` needs few values, such as months.
    """
    keys = sketches.agg(F.sort_array(F.collect_set(key))).scalar()
    ranges = sketches.withColumn("first", F.explode(keys)).where(F.col("first") <= F.col(key))
    so_far = Window.partitionBy("first").orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    merged = ranges.select("first", F.col(key).alias("last"), F.hll_union_agg("sketch").over(so_far).alias("sketch"))
    return merged.select("first", "last", F.hll_sketch_estimate("sketch").alias("estimate"))
