"""Running rollups over report rows that arrive as a stream of files.

Each job reads a landing table with the file stream source, drops lines delivered again (state keyed by
(file_id, line_no), kept across triggers in the checkpoint), aggregates per key and emits the updated totals of
every trigger through ``foreachBatch``.  A trigger's updates are written to a folder named by its batch id with
a new attempt folder under the batch id, and nothing is overwritten.  A batch replayed after a failure carries the
same totals for the same keys, so its attempts agree; the checkpoint makes a restart resume at the first
uncommitted batch.  The current totals are, per key, the row of the latest batch that updated it.

No watermark is set: late rows, however late, still count.  The dedup state therefore grows with the lines
seen; on a cluster, run these jobs with the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) so the state lives on local disk rather than the heap.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerscope.functions.cleaning import MONEY, clean_money, parse_report_date, week_start
from sellerscope.session import run_dir
from sellerscope.sources.tables import LINE_KEY, read_raw, table_path

# Bytes of new files picked up per trigger, so that a backlog takes few triggers and none reads all of it at once.
BYTES_PER_TRIGGER = 256 << 30


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str, max_bytes: int = BYTES_PER_TRIGGER) -> DataFrame:
    """A landing table read as a stream: a table folder is watched for new files; a single-file table is
    picked from its folder by name."""
    path = table_path(data_dir, name)
    schema = read_raw(spark, data_dir, name).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[-1]).parquet(data_dir.rstrip("/"))


def run_upserting(totals: DataFrame, keys: list[str], out_dir: str, name: str) -> DataFrame:
    """Run an aggregating stream to completion in update mode; return the current totals per key."""
    updates = f"{out_dir}/updates"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{updates}/batch={batch_id}/attempt={uuid.uuid4().hex}")

    query = (
        totals.writeStream.queryName(f"{name}_{out_dir.rsplit('/', 1)[-1]}")
        .outputMode("update")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    values = [c for c in totals.columns if c not in keys]
    jvm = totals.sparkSession.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(updates)
    if not hpath.getFileSystem(totals.sparkSession.sparkContext._jsc.hadoopConfiguration()).exists(hpath):
        # No trigger produced rows: the totals are empty.
        return totals.sparkSession.createDataFrame([], totals.schema)
    return current_totals(totals.sparkSession, updates, keys, values)


def current_totals(spark: SparkSession, updates: str, keys: list[str], values: list[str]) -> DataFrame:
    """Per key, the values written by the latest batch that updated it."""
    written = spark.read.parquet(updates)
    latest = written.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("v"))
    return latest.select(*keys, *[F.col("v")[c].alias(c) for c in values])


def ad_term_rollup_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running Sponsored Products totals per (campaign, term): impressions, clicks, 7-day orders, spend, rows.

    Lines delivered again count once; rows with old report dates still count.
    """
    rows = stream_table(spark, data_dir, "sp_search_terms").where(F.col("customer_search_term").isNotNull())
    rows = rows.select(
        *LINE_KEY, "campaign_name", F.col("customer_search_term").alias("term"), "impressions", "clicks",
        "orders_7d", clean_money("spend").alias("spend"),
    ).dropDuplicates(LINE_KEY)
    zero = F.lit(0).cast("bigint")
    totals = rows.groupBy("campaign_name", "term").agg(
        F.coalesce(F.sum("impressions"), zero).alias("impressions"),
        F.coalesce(F.sum("clicks"), zero).alias("clicks"),
        F.coalesce(F.sum("orders_7d"), zero).alias("orders"),
        F.coalesce(F.sum("spend"), F.lit(0).cast(MONEY)).cast(MONEY).alias("spend"),
        F.count(F.lit(1)).alias("rows"),
    )
    path = out_dir or run_dir(spark, "ad_term_rollup_stream")
    return run_upserting(totals, ["campaign_name", "term"], path, "ad_term_rollup")


def funnel_rollup_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running weekly volumes per (term, Monday): query volume, purchases and kept rows.

    Lines delivered again count once; no row is dropped for lateness.
    """
    rows = stream_table(spark, data_dir, "search_funnel").select(
        *LINE_KEY, F.col("search_query").alias("term"), parse_report_date("report_date").alias("report_date"),
        "query_volume", "purchase_count",
    )
    rows = rows.where(F.col("term").isNotNull() & F.col("report_date").isNotNull()).dropDuplicates(LINE_KEY)
    zero = F.lit(0).cast("bigint")
    totals = rows.groupBy("term", week_start("report_date").alias("period")).agg(
        F.coalesce(F.sum("query_volume"), zero).alias("query_volume"),
        F.coalesce(F.sum("purchase_count"), zero).alias("purchase_count"),
        F.count(F.lit(1)).alias("rows"),
    )
    path = out_dir or run_dir(spark, "funnel_rollup_stream")
    return run_upserting(totals, ["term", "period"], path, "funnel_rollup")



