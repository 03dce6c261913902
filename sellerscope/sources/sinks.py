"""Report sinks: typed Parquet tables and header CSV exports.

A job that must keep its output writes it once, then returns a DataFrame that reads what was written.  The
plan is computed once, and the lineage of everything downstream starts at the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clustered(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Rows dealt by the partition columns, so that a value's rows meet in few files.

    Adaptive execution sizes the tasks: it splits those of a large value and joins those of small ones.
    """
    return df.hint("rebalance", *[F.col(c) for c in partition_by])


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet (optionally partitioned) to a new ``path`` and return the table read back.

    It is read by the schema of ``df``: a partitioned table without rows has no file to tell it.
    """
    rows = clustered(df, partition_by) if partition_by else df
    writer = rows.write.mode("errorifexists").partitionBy(*partition_by or [])
    writer.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    return table.select(*df.columns)


def write_report_csv(df: DataFrame, path: str, partition_by: list[str] | None = None, dealt: bool = False) -> str:
    """Write a header CSV report without an index column, one folder per partition value.

    Fields with commas or quotes are quoted and quotes are doubled, so any spreadsheet reads the export.  ``dealt`` says that
    the rows of a partition value already lie together.
    """
    rows = clustered(df, partition_by) if partition_by and not dealt else df
    writer = rows.write.mode("errorifexists").option("header", True).option("escape", '"')
    writer.partitionBy(*partition_by or []).csv(path)
    return path


def write_report(df: DataFrame, path: str, by: list[str]) -> DataFrame:
    """Write a report as a table and, from it, as header CSV with one folder per value of ``by``; returns the table.

    The rows are dealt by ``by`` once, for the table: its files keep a value's rows together, so the export shuffles nothing.
    """
    table = write_table(clustered(df, by), f"{path}/table")
    write_report_csv(table, f"{path}/csv", by, dealt=True)
    return table
